WITH recs AS (SELECT DISTINCT * FROM bronze_records),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN timezone('UTC', try_strptime(period, '%Y-%m-%dT%H')) END AS hour_ts, CASE
        WHEN regexp_full_match(trim(value), '-?[0-9]+') THEN TRY_CAST(trim(value) AS BIGINT)
        WHEN regexp_full_match(trim(value), '-?[0-9]+[.][0-9]+') THEN TRY_CAST(regexp_extract(trim(value), '^(-?[0-9]+)', 1) AS BIGINT)
        WHEN regexp_full_match(trim(value), '-?[0-9]+([.][0-9]+)?[eE][+-]?[0-9]+') THEN TRY_CAST(trunc(TRY_CAST(trim(value) AS DOUBLE)) AS BIGINT)
        WHEN trim(value) = 'true' THEN 1
        WHEN trim(value) = 'false' THEN 0
        WHEN regexp_full_match(trim(value), '"\s*[+-]?[0-9]+\s*"') THEN TRY_CAST(regexp_extract(trim(value), '^"\s*([+-]?[0-9]+)\s*"$', 1) AS BIGINT)
    END AS as_int FROM recs
),
checked AS (
    SELECT *,
        CASE
            WHEN hour_ts IS NULL THEN 1
            WHEN respondent IS NULL OR length(respondent) > 10 THEN 2
            WHEN type IS NULL THEN 3
            WHEN as_int IS NULL THEN 4
        END AS record_rank
    FROM parsed
),
groups AS (
    SELECT payload_id, period, respondent,
        any_value(hour_ts) AS "timestamp",
        max(landed_at) AS landed_at,
        count(*) AS n_records,
        count(*) FILTER (WHERE record_rank IS NOT NULL) AS n_bad,
        count(*) FILTER (WHERE record_rank IS NULL) AS n_kept,
        min(record_rank) AS record_rank,
        arg_max(as_int, pos) FILTER (WHERE record_rank IS NULL AND type = 'D') AS demand_mwh,
        arg_max(as_int, pos) FILTER (WHERE record_rank IS NULL AND type = 'DF') AS demand_forecast_mwh,
        arg_max(as_int, pos) FILTER (WHERE record_rank IS NULL AND type = 'NG') AS net_generation_mwh,
        arg_max(as_int, pos) FILTER (WHERE record_rank IS NULL AND type = 'TI') AS total_interchange_mwh,
        arg_min_null(respondent_name, pos) FILTER (WHERE record_rank IS NULL) AS region_name,
        arg_min_null(value_units, pos) FILTER (WHERE record_rank IS NULL) AS value_units
    FROM checked
    GROUP BY payload_id, period, respondent
),
ranked AS (
    SELECT *,
        coalesce(record_rank, CASE WHEN n_kept > 0 THEN CASE
            WHEN NOT (coalesce(demand_mwh BETWEEN -2147483648 AND 2147483647, true) AND coalesce(demand_forecast_mwh BETWEEN -2147483648 AND 2147483647, true)
                      AND coalesce(net_generation_mwh BETWEEN -2147483648 AND 2147483647, true) AND coalesce(total_interchange_mwh BETWEEN -2147483648 AND 2147483647, true)) THEN 5
            WHEN length(region_name) > 50 THEN 6
            WHEN length(value_units) > 20 THEN 7
        END END) AS group_rank
    FROM groups
),
verdicts AS (
    SELECT payload_id,
        (['bad_period', 'bad_region', 'bad_type', 'bad_value', 'out_of_range', 'long_name', 'long_units'])[min(group_rank)] AS reason,
        sum(n_records)::BIGINT AS n_records,
        sum(n_bad)::BIGINT AS n_bad,
        max(landed_at) AS landed_at
    FROM ranked
    GROUP BY payload_id
),
accepted AS (
    SELECT r.* FROM ranked r JOIN verdicts v USING (payload_id)
    WHERE v.reason IS NULL AND r.n_kept > 0
),
incoming AS (
    SELECT "timestamp", respondent AS region_code, payload_id, landed_at, region_name,
        demand_mwh::INTEGER AS demand_mwh, demand_forecast_mwh::INTEGER AS demand_forecast_mwh,
        net_generation_mwh::INTEGER AS net_generation_mwh,
        total_interchange_mwh::INTEGER AS total_interchange_mwh, value_units
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY "timestamp", respondent ORDER BY landed_at DESC, payload_id DESC) = 1
),
old AS (SELECT DISTINCT * FROM hourly_readings)
SELECT "timestamp", respondent AS region_code, count(*) AS n_payloads,
    count(DISTINCT demand_mwh) AS n_demand_values,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    arg_max_null(demand_mwh, (landed_at, payload_id))::INTEGER AS final_demand_mwh
FROM accepted GROUP BY ALL
