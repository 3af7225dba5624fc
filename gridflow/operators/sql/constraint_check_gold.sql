SELECT DISTINCT date, region_code, rule FROM (
    SELECT date, region_code, unnest([
        CASE WHEN date IS NULL OR region_code IS NULL THEN 'null_key' END,
        CASE WHEN ingested_at IS NULL THEN 'null_ingested_at' END,
        CASE WHEN length(region_code) > 10 THEN 'long_region_code' END,
        CASE WHEN total_demand_mwh NOT BETWEEN -2147483648 AND 2147483647
              OR total_net_generation_mwh NOT BETWEEN -2147483648 AND 2147483647 THEN 'int_overflow' END
    ]) AS rule
    FROM gold_daily_totals
    UNION ALL
    SELECT date, region_code, 'duplicate_key' FROM gold_daily_totals
    GROUP BY date, region_code HAVING count(*) > 1
) WHERE rule IS NOT NULL
