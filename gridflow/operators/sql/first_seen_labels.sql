SELECT payload_id, period, respondent,
    arg_min_null(respondent_name, pos) AS region_name,
    arg_min_null(value_units, pos) AS value_units,
    min(pos) AS first_pos,
    count(DISTINCT respondent_name) AS n_names
FROM (SELECT DISTINCT * FROM bronze_records)
GROUP BY payload_id, period, respondent
