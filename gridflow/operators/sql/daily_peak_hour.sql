WITH hr AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM hourly_readings)
SELECT date, region_code,
    min(hour(timezone('UTC', "timestamp"))) FILTER (WHERE demand_mwh = day_peak) AS peak_hour,
    max(demand_mwh) AS peak_demand_mwh
FROM (SELECT *, max(demand_mwh) OVER (PARTITION BY date, region_code) AS day_peak FROM hr)
GROUP BY date, region_code
