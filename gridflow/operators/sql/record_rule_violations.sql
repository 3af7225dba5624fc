WITH r AS (SELECT DISTINCT * FROM bronze_records)
SELECT DISTINCT payload_id, pos, rule FROM (
    SELECT payload_id, pos, unnest([
        CASE WHEN (CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN timezone('UTC', try_strptime(period, '%Y-%m-%dT%H')) END) IS NULL THEN 'bad_period' END,
        CASE WHEN respondent IS NULL OR length(respondent) > 10 THEN 'bad_region' END,
        CASE WHEN type IS NULL THEN 'bad_type' END,
        CASE WHEN (CASE
        WHEN regexp_full_match(trim(value), '-?[0-9]+') THEN TRY_CAST(trim(value) AS BIGINT)
        WHEN regexp_full_match(trim(value), '-?[0-9]+[.][0-9]+') THEN TRY_CAST(regexp_extract(trim(value), '^(-?[0-9]+)', 1) AS BIGINT)
        WHEN regexp_full_match(trim(value), '-?[0-9]+([.][0-9]+)?[eE][+-]?[0-9]+') THEN TRY_CAST(trunc(TRY_CAST(trim(value) AS DOUBLE)) AS BIGINT)
        WHEN trim(value) = 'true' THEN 1
        WHEN trim(value) = 'false' THEN 0
        WHEN regexp_full_match(trim(value), '"\s*[+-]?[0-9]+\s*"') THEN TRY_CAST(regexp_extract(trim(value), '^"\s*([+-]?[0-9]+)\s*"$', 1) AS BIGINT)
    END) IS NULL THEN 'bad_value' END,
        CASE WHEN length(respondent_name) > 50 THEN 'long_name' END,
        CASE WHEN length(value_units) > 20 THEN 'long_units' END,
        CASE WHEN type IS NOT NULL AND type NOT IN ('D', 'DF', 'NG', 'TI') THEN 'unknown_type' END
    ]) AS rule FROM r
) WHERE rule IS NOT NULL
