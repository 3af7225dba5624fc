WITH hr AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM hourly_readings)
SELECT date, region_code,
    max(region_name) AS region_name,
    sum(demand_mwh)::BIGINT AS total_demand_mwh,
    avg(demand_mwh) AS average_demand_mwh,
    max(demand_mwh) AS peak_demand_mwh,
    min(hour(timezone('UTC', "timestamp"))) FILTER (WHERE demand_mwh = day_peak) AS peak_hour,
    sum(demand_forecast_mwh)::BIGINT AS total_forecast_mwh,
    sum(CASE WHEN demand_mwh IS NOT NULL AND demand_forecast_mwh IS NOT NULL THEN demand_mwh::BIGINT - demand_forecast_mwh END)::BIGINT AS forecast_error_mwh,
    avg(CASE WHEN demand_mwh IS NOT NULL AND demand_forecast_mwh IS NOT NULL THEN demand_mwh::BIGINT - demand_forecast_mwh END) AS average_forecast_error_mwh,
    sum(net_generation_mwh)::BIGINT AS total_net_generation_mwh,
    sum(total_interchange_mwh)::BIGINT AS total_interchange_mwh,
    max(value_units) AS value_units,
    TIMESTAMPTZ '2025-04-01 00:15:00+00' AS ingested_at
FROM (SELECT *, max(demand_mwh) OVER (PARTITION BY date, region_code) AS day_peak FROM hr)
GROUP BY date, region_code
