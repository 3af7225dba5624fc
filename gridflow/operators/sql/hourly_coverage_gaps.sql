WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-02-28 23:00:00+00', INTERVAL 1 HOUR)) AS h
),
missing AS (
    SELECT g.region_code, h.h FROM grid_regions g CROSS JOIN hours h
    WHERE g.in_scope AND NOT EXISTS (
        SELECT 1 FROM hourly_readings r WHERE r.region_code = g.region_code AND r."timestamp" = h.h)
),
runs AS (
    SELECT region_code, h,
        h - to_hours(row_number() OVER (PARTITION BY region_code ORDER BY h)) AS grp
    FROM missing
)
SELECT region_code, min(h) AS gap_start, max(h) AS gap_end, count(*) AS n_hours
FROM runs GROUP BY region_code, grp
