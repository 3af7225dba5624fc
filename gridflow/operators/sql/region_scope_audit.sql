WITH seen AS (
    SELECT respondent, count(*) AS n_records, count(DISTINCT payload_id) AS n_payloads
    FROM bronze_records WHERE respondent IS NOT NULL GROUP BY respondent
)
SELECT s.respondent, s.n_records, s.n_payloads,
    (SELECT min(g.region_code::BLOB)::VARCHAR FROM grid_regions g
     WHERE upper(trim(g.region_code)) = upper(trim(s.respondent))) AS near_code
FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM grid_regions g WHERE g.region_code = s.respondent)
