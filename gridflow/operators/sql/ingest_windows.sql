WITH w AS (
    SELECT r.region_code,
        CASE WHEN c.region_code IS NOT NULL THEN c.last_ingested_utc + INTERVAL 1 HOUR
             ELSE TIMESTAMPTZ '2025-04-01 00:10:00+00' - INTERVAL 30 DAY END AS start,
        TIMESTAMPTZ '2025-04-01 00:00:00+00' AS "end",
        c.region_code IS NULL AS bootstrap
    FROM grid_regions r LEFT JOIN region_cursors c ON c.region_code = r.region_code
    WHERE r.in_scope
)
SELECT region_code, date_trunc('hour', start) AS window_start, "end" AS window_end,
    strftime(timezone('UTC', date_trunc('hour', start)), '%Y-%m-%dT%H') AS start_label,
    strftime(timezone('UTC', "end"), '%Y-%m-%dT%H') AS end_label,
    bootstrap
FROM w WHERE start < "end"
