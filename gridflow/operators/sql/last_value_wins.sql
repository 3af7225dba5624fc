SELECT payload_id, period, respondent, type,
    arg_max_null(value, pos) AS value, max(pos) AS last_pos, count(*) AS n_records
FROM (SELECT DISTINCT * FROM bronze_records)
GROUP BY payload_id, period, respondent, type
