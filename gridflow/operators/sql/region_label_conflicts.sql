WITH r AS (SELECT * FROM bronze_records WHERE respondent IS NOT NULL),
names AS (
    SELECT respondent, respondent_name AS label, count(*) AS n FROM r
    WHERE respondent_name IS NOT NULL GROUP BY ALL
),
units AS (
    SELECT respondent, value_units AS label, count(*) AS n FROM r
    WHERE value_units IS NOT NULL GROUP BY ALL
),
top_names AS (
    SELECT respondent, count(*) AS n_names,
        (list(label ORDER BY n DESC, label::BLOB ASC))[1] AS top_name
    FROM names GROUP BY respondent
),
top_units AS (
    SELECT respondent, count(*) AS n_units,
        (list(label ORDER BY n DESC, label::BLOB ASC))[1] AS top_units
    FROM units GROUP BY respondent
)
SELECT respondent, coalesce(n_names, 0)::BIGINT AS n_names, coalesce(n_units, 0)::BIGINT AS n_units,
    top_name, top_units
FROM top_names FULL JOIN top_units USING (respondent)
WHERE coalesce(n_names, 0) > 1 OR coalesce(n_units, 0) > 1
