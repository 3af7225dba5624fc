SELECT value, CASE
        WHEN regexp_full_match(trim(value), '-?[0-9]+') THEN TRY_CAST(trim(value) AS BIGINT)
        WHEN regexp_full_match(trim(value), '-?[0-9]+[.][0-9]+') THEN TRY_CAST(regexp_extract(trim(value), '^(-?[0-9]+)', 1) AS BIGINT)
        WHEN regexp_full_match(trim(value), '-?[0-9]+([.][0-9]+)?[eE][+-]?[0-9]+') THEN TRY_CAST(trunc(TRY_CAST(trim(value) AS DOUBLE)) AS BIGINT)
        WHEN trim(value) = 'true' THEN 1
        WHEN trim(value) = 'false' THEN 0
        WHEN regexp_full_match(trim(value), '"\s*[+-]?[0-9]+\s*"') THEN TRY_CAST(regexp_extract(trim(value), '^"\s*([+-]?[0-9]+)\s*"$', 1) AS BIGINT)
    END AS as_int,
    (CASE
        WHEN regexp_full_match(trim(value), '-?[0-9]+') THEN TRY_CAST(trim(value) AS BIGINT)
        WHEN regexp_full_match(trim(value), '-?[0-9]+[.][0-9]+') THEN TRY_CAST(regexp_extract(trim(value), '^(-?[0-9]+)', 1) AS BIGINT)
        WHEN regexp_full_match(trim(value), '-?[0-9]+([.][0-9]+)?[eE][+-]?[0-9]+') THEN TRY_CAST(trunc(TRY_CAST(trim(value) AS DOUBLE)) AS BIGINT)
        WHEN trim(value) = 'true' THEN 1
        WHEN trim(value) = 'false' THEN 0
        WHEN regexp_full_match(trim(value), '"\s*[+-]?[0-9]+\s*"') THEN TRY_CAST(regexp_extract(trim(value), '^"\s*([+-]?[0-9]+)\s*"$', 1) AS BIGINT)
    END) IS NOT NULL AS valid,
    coalesce((CASE
        WHEN regexp_full_match(trim(value), '-?[0-9]+') THEN TRY_CAST(trim(value) AS BIGINT)
        WHEN regexp_full_match(trim(value), '-?[0-9]+[.][0-9]+') THEN TRY_CAST(regexp_extract(trim(value), '^(-?[0-9]+)', 1) AS BIGINT)
        WHEN regexp_full_match(trim(value), '-?[0-9]+([.][0-9]+)?[eE][+-]?[0-9]+') THEN TRY_CAST(trunc(TRY_CAST(trim(value) AS DOUBLE)) AS BIGINT)
        WHEN trim(value) = 'true' THEN 1
        WHEN trim(value) = 'false' THEN 0
        WHEN regexp_full_match(trim(value), '"\s*[+-]?[0-9]+\s*"') THEN TRY_CAST(regexp_extract(trim(value), '^"\s*([+-]?[0-9]+)\s*"$', 1) AS BIGINT)
    END) BETWEEN -2147483648 AND 2147483647, false) AS fits_int,
    count(*) AS n
FROM bronze_records WHERE value IS NOT NULL GROUP BY value
