WITH hr AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM hourly_readings)
SELECT date, region_code,
    sum(demand_mwh)::BIGINT AS total_demand_mwh,
    sum(net_generation_mwh)::BIGINT AS total_net_generation_mwh
FROM hr GROUP BY date, region_code
