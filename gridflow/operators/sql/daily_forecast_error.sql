WITH hr AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM hourly_readings)
SELECT date, region_code,
    sum(demand_forecast_mwh)::BIGINT AS total_forecast_mwh,
    sum(CASE WHEN demand_mwh IS NOT NULL AND demand_forecast_mwh IS NOT NULL THEN demand_mwh::BIGINT - demand_forecast_mwh END)::BIGINT AS forecast_error_mwh,
    avg(CASE WHEN demand_mwh IS NOT NULL AND demand_forecast_mwh IS NOT NULL THEN demand_mwh::BIGINT - demand_forecast_mwh END) AS average_forecast_error_mwh
FROM hr GROUP BY date, region_code
