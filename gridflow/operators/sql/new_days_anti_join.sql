WITH hr AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM hourly_readings)
SELECT date, region_code, count(*) AS n_hours,
    sum(demand_mwh)::BIGINT AS total_demand_mwh,
    sum(net_generation_mwh)::BIGINT AS total_net_generation_mwh
FROM hr
WHERE NOT EXISTS (SELECT 1 FROM gold_daily_totals g WHERE g.date = hr.date AND g.region_code = hr.region_code)
GROUP BY date, region_code
