SELECT region_code,
    '{"last_ingested_utc":"' ||
        CASE WHEN microsecond(last_ingested_utc) % 1000000 = 0
             THEN strftime(timezone('UTC', last_ingested_utc), '%Y-%m-%dT%H:%M:%S')
             ELSE strftime(timezone('UTC', last_ingested_utc), '%Y-%m-%dT%H:%M:%S.%f') END
        || '+00:00"}' AS doc,
    last_ingested_utc AS decoded
FROM region_cursors
