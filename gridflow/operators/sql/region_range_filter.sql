SELECT r.*, CASE WHEN regexp_full_match(r.period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN timezone('UTC', try_strptime(r.period, '%Y-%m-%dT%H')) END AS hour_ts
FROM bronze_records r
WHERE r.respondent IN (SELECT region_code FROM grid_regions WHERE in_scope)
  AND (CASE WHEN regexp_full_match(r.period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN timezone('UTC', try_strptime(r.period, '%Y-%m-%dT%H')) END) BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-07 23:00:00+00'
