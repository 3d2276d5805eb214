-- uses: records
WITH fresh AS (
    SELECT topic, cd_piezometro, dt_inspecao AS new_date, qt_leitura AS new_reading FROM records WHERE in_catalog
), items AS (
    SELECT topic, unnest(list) AS item, generate_subscripts(list, 1) AS place
    FROM (SELECT topic, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$[*]') AS list FROM retained_topics)
), retained AS (
    SELECT topic, try_cast(item ->> '$.CD_PIEZOMETRO' AS BIGINT) AS cd_piezometro,
           try_cast(regexp_extract(item ->> '$.DT_INSPECAO', '^\d{4}-\d\d-\d\d') AS DATE) AS old_date,
           CASE WHEN json_type(item, '$.QT_LEITURA') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(item ->> '$.QT_LEITURA' AS DOUBLE) END AS old_reading
    FROM items
    WHERE json_type(item, '$.CD_PIEZOMETRO') IN ('BIGINT', 'UBIGINT')
    QUALIFY place = max(place) OVER (PARTITION BY topic, cd_piezometro)
)
SELECT topic, cd_piezometro,
       CASE WHEN retained.topic IS NULL THEN 'added'
            WHEN fresh.topic IS NULL AND retained.topic IN (SELECT topic FROM fresh) THEN 'removed'
            WHEN fresh.topic IS NULL THEN 'stale'
            WHEN (old_date, old_reading) IS NOT DISTINCT FROM (new_date, new_reading) THEN 'unchanged'
            ELSE 'changed' END AS change_type,
       old_date, new_date, old_reading, new_reading
FROM fresh FULL JOIN retained USING (topic, cd_piezometro)
