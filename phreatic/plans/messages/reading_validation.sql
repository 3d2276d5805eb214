-- uses: all_readings, register
SELECT *
FROM (
    SELECT feed, envelope_seq, category, reading_pos, reading_id, unnest([
        CASE WHEN reading_id IN ('undefined', 'null', '') THEN 'missing_id' END,
        CASE WHEN contains(reading_id, '/') OR contains(reading_id, '\') THEN 'unsafe_id' END,
        CASE WHEN contains(reading_id, 'leituras') THEN 'misrouted_id' END,
        CASE WHEN occurrence > 1 THEN 'repeated_id' END,
        CASE WHEN valor IS NULL THEN 'no_value' END,
        CASE WHEN r.cd_piezometro IS NULL THEN 'no_code'
             WHEN in_catalog IS NULL THEN 'unknown_instrument'
             WHEN NOT in_catalog THEN 'not_in_catalog' END,
        CASE WHEN type_group != category THEN 'wrong_category' END]) AS problem
    FROM (
        SELECT *, row_number() OVER (PARTITION BY envelope_seq, reading_id ORDER BY category_pos, reading_pos) AS occurrence
        FROM all_readings
        WHERE in_log
    ) r LEFT JOIN register USING (cd_piezometro)
)
WHERE problem IS NOT NULL
