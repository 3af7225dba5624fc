SELECT r.region_code, r.region_name, c.last_ingested_utc,
    CAST(trunc((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(c.last_ingested_utc)) / 3600000000.0) AS BIGINT) AS lag_hours,
    c.region_code IS NULL AS never_ingested
FROM grid_regions r LEFT JOIN region_cursors c ON c.region_code = r.region_code
WHERE r.in_scope
