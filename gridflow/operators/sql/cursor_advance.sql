WITH p AS (
    SELECT *, TRY_CAST(body AS JSON) AS doc FROM bronze_payloads
),
moved AS (
    SELECT region_code, arg_max(window_end, (landed_at, payload_id)) AS new
    FROM p
    WHERE doc IS NOT NULL AND json_type(doc, '$.response.data') = 'ARRAY'
      AND json_array_length(doc, '$.response.data') > 0
    GROUP BY region_code
)
SELECT region_code, coalesce(m.new, c.last_ingested_utc) AS last_ingested_utc,
    c.last_ingested_utc IS NULL OR (m.new IS NOT NULL AND m.new <> c.last_ingested_utc) AS changed
FROM region_cursors c FULL JOIN moved m USING (region_code)
