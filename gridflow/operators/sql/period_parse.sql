SELECT period, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN timezone('UTC', try_strptime(period, '%Y-%m-%dT%H')) END AS hour_ts,
    CAST(timezone('UTC', CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN timezone('UTC', try_strptime(period, '%Y-%m-%dT%H')) END) AS DATE) AS day, count(*) AS n
FROM bronze_records WHERE period IS NOT NULL GROUP BY period
