WITH p AS (
    SELECT *, TRY_CAST(body AS JSON) AS doc FROM bronze_payloads
)
SELECT payload_id, region_code, doc IS NOT NULL AS parsed,
    coalesce(doc IS NOT NULL AND json_type(doc, '$.response') = 'OBJECT', false) AS has_response,
    CASE WHEN doc IS NULL THEN body END AS corrupt_text,
    year(timezone('UTC', landed_at))::INTEGER AS year, month(timezone('UTC', landed_at))::INTEGER AS month,
    day(timezone('UTC', landed_at))::INTEGER AS day, hour(timezone('UTC', landed_at))::INTEGER AS hour
FROM p
