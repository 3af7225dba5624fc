WITH hr AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM hourly_readings)
SELECT date, region_code, sum(total_interchange_mwh)::BIGINT AS total_interchange_mwh
FROM hr GROUP BY date, region_code
