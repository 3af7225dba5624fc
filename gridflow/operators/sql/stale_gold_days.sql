WITH hr AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM hourly_readings),
cur AS (
    SELECT date, region_code, sum(demand_mwh)::BIGINT AS current_demand_mwh,
        sum(net_generation_mwh)::BIGINT AS current_net_generation_mwh, count(*) AS n_hours
    FROM hr GROUP BY date, region_code
),
g AS (SELECT DISTINCT date, region_code, total_demand_mwh, total_net_generation_mwh FROM gold_daily_totals)
SELECT g.date, g.region_code, g.total_demand_mwh AS stored_demand_mwh, cur.current_demand_mwh,
    g.total_net_generation_mwh AS stored_net_generation_mwh, cur.current_net_generation_mwh, cur.n_hours
FROM g JOIN cur USING (date, region_code)
WHERE g.total_demand_mwh IS DISTINCT FROM cur.current_demand_mwh
   OR g.total_net_generation_mwh IS DISTINCT FROM cur.current_net_generation_mwh
