WITH used AS (
    SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, "timestamp", region_code, demand_mwh
    FROM hourly_readings WHERE demand_mwh IS NOT NULL
),
system AS (SELECT month, "timestamp", sum(demand_mwh)::BIGINT AS total FROM used GROUP BY ALL),
peaks AS (SELECT * FROM system QUALIFY row_number() OVER (PARTITION BY month ORDER BY total DESC, "timestamp") = 1),
own AS (SELECT * FROM used QUALIFY row_number() OVER (PARTITION BY month, region_code ORDER BY demand_mwh DESC, "timestamp") = 1)
SELECT o.month, o.region_code, p."timestamp" AS system_peak_hour, p.total AS system_peak_mwh,
    u.demand_mwh AS region_demand_mwh, u.demand_mwh / nullif(p.total, 0)::DOUBLE AS share,
    o.demand_mwh AS own_peak_mwh, o."timestamp" AS own_peak_hour
FROM own o JOIN peaks p USING (month)
LEFT JOIN used u ON u."timestamp" = p."timestamp" AND u.region_code = o.region_code
