WITH hr AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM hourly_readings)
SELECT date, region_code,
    avg(demand_mwh) AS average_demand_mwh,
    max(demand_mwh) AS peak_demand_mwh,
    count(demand_mwh) AS n_demand_hours
FROM hr GROUP BY date, region_code
