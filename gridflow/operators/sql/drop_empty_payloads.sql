WITH p AS (
    SELECT payload_id, body, TRY_CAST(body AS JSON) AS doc FROM bronze_payloads
)
SELECT payload_id,
    CASE WHEN doc IS NULL THEN 'malformed'
         WHEN json_type(doc, '$.response.data') = 'ARRAY' AND json_array_length(doc, '$.response.data') > 0 THEN 'records'
         ELSE 'empty' END AS status,
    CASE WHEN doc IS NULL THEN NULL
         WHEN json_type(doc, '$.response.data') = 'ARRAY' THEN json_array_length(doc, '$.response.data')::INTEGER
         ELSE 0 END AS n_records
FROM p
