-- The readings of all well-formed envelopes, with typed keys. Ids are taken to be scalars.
-- uses: well_formed
SELECT in_log, feed, seq AS envelope_seq, ts, category, category_pos::INTEGER AS category_pos,
       reading_pos::INTEGER AS reading_pos, reading,
       CASE WHEN json_type(reading, '$.id') IS NULL THEN 'undefined'
            WHEN json_type(reading, '$.id') = 'DOUBLE' THEN regexp_replace(reading ->> '$.id', '\.0$', '')
            ELSE coalesce(reading ->> '$.id', 'null') END AS reading_id,
       CASE WHEN regexp_full_match(reading ->> '$.CD_PIEZOMETRO',
                     CASE json_type(reading, '$.CD_PIEZOMETRO') WHEN 'VARCHAR' THEN '[0-9]+' ELSE '-?[0-9]+(\.0)?' END)
            THEN nullif(try_cast(reading ->> '$.CD_PIEZOMETRO' AS BIGINT), 0) END AS cd_piezometro,
       CASE WHEN json_type(reading, '$.valor') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(reading ->> '$.valor' AS DOUBLE) END AS valor,
       CASE WHEN (reading -> '$.caminho_imagem')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '-0.0', '""')
            THEN reading ->> '$.caminho_imagem' END AS own_path,
       coalesce((reading -> '$.foto')::VARCHAR, 'null') NOT IN ('null', 'false', '0', '0.0', '-0.0', '""') AS has_foto
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS reading, unnest(range(len(items))) AS reading_pos
    FROM (
        SELECT in_log, feed, seq, ts, unnest(names) AS category, unnest(range(len(names))) AS category_pos,
               json_extract(unnest(categories), '$[*]') AS items
        FROM well_formed
    )
)
