WITH hr AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM hourly_readings)
SELECT date, region_code,
    count(*) AS n_hours,
    count(demand_mwh) AS n_demand,
    count(demand_forecast_mwh) AS n_forecast,
    count(net_generation_mwh) AS n_generation,
    count(total_interchange_mwh) AS n_interchange,
    count(*) FILTER (WHERE demand_mwh IS NOT NULL AND demand_forecast_mwh IS NOT NULL
        AND net_generation_mwh IS NOT NULL AND total_interchange_mwh IS NOT NULL) AS n_complete,
    count(*) FILTER (WHERE demand_mwh IS NULL AND demand_forecast_mwh IS NULL
        AND net_generation_mwh IS NULL AND total_interchange_mwh IS NULL) AS n_empty
FROM hr GROUP BY date, region_code
