-- uses: all_readings
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_readings, count(DISTINCT feed) AS n_feeds, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT feed, ts, unnest(json_keys(reading)) AS field_name, unnest(json_type(reading, '$.*')) AS kind
    FROM all_readings
    WHERE in_log
)
GROUP BY ALL
