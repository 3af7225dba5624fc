WITH r AS (
    SELECT respondent, landed_at, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN timezone('UTC', try_strptime(period, '%Y-%m-%dT%H')) END AS hour_ts FROM bronze_records
)
SELECT respondent, CAST(timezone('UTC', hour_ts) AS DATE) AS date,
    count(*) AS n_records,
    count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(hour_ts + INTERVAL 1 HOUR) > 7200000000) AS n_late,
    max(epoch_us(landed_at) - epoch_us(hour_ts + INTERVAL 1 HOUR)) / 3600000000.0 AS max_lateness_hours,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM r WHERE hour_ts IS NOT NULL AND respondent IS NOT NULL
GROUP BY ALL
