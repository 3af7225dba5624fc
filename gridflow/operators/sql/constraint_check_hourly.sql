SELECT DISTINCT "timestamp", region_code, rule FROM (
    SELECT "timestamp", region_code, unnest([
        CASE WHEN "timestamp" IS NULL OR region_code IS NULL THEN 'null_key' END,
        CASE WHEN ingested_at IS NULL THEN 'null_ingested_at' END,
        CASE WHEN length(region_code) > 10 THEN 'long_region_code' END,
        CASE WHEN length(region_name) > 50 THEN 'long_region_name' END,
        CASE WHEN length(value_units) > 20 THEN 'long_value_units' END,
        CASE WHEN "timestamp" <> date_trunc('hour', "timestamp") THEN 'not_on_hour' END
    ]) AS rule
    FROM hourly_readings
    UNION ALL
    SELECT "timestamp", region_code, 'duplicate_key' FROM hourly_readings
    GROUP BY "timestamp", region_code HAVING count(*) > 1
) WHERE rule IS NOT NULL
