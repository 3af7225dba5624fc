WITH hr AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM hourly_readings),
daily AS (
    SELECT date, region_code, sum(demand_mwh)::BIGINT AS total_demand_mwh,
        sum(net_generation_mwh)::BIGINT AS total_net_generation_mwh
    FROM hr GROUP BY date, region_code
),
g AS (SELECT DISTINCT * FROM gold_daily_totals)
SELECT date, region_code, total_demand_mwh, total_net_generation_mwh, ingested_at FROM g
UNION ALL
SELECT date, region_code, total_demand_mwh, total_net_generation_mwh, TIMESTAMPTZ '2025-04-01 00:15:00+00'
FROM daily d WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.date = d.date AND g.region_code = d.region_code)
