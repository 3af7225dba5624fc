SELECT payload_id, original_payload_id, is_original, n_copies
FROM (
    SELECT payload_id,
        first_value(payload_id) OVER w AS original_payload_id,
        payload_id = first_value(payload_id) OVER w AS is_original,
        count(*) OVER w AS n_copies
    FROM bronze_payloads
    WINDOW w AS (PARTITION BY region_code, window_start, window_end, body ORDER BY landed_at, payload_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) t
WHERE n_copies >= 2
