-- uses: delivered, register, measurements
WITH last_versions AS (
    SELECT *, reading ->> '$.data' AS stated
    FROM delivered
    QUALIFY row_number() OVER (
        PARTITION BY feed, reading_id ORDER BY ts DESC, envelope_seq DESC, category_pos DESC, reading_pos DESC) = 1
), history AS (
    SELECT cd_piezometro, dt_inspecao, qt_leitura, false AS is_added FROM measurements
    UNION ALL
    SELECT cd_piezometro,
           coalesce(CASE WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\d') THEN try_cast(stated AS DATE) END, ts::DATE),
           valor, true
    FROM last_versions
    WHERE reading_id NOT IN ('undefined', 'null', '') AND valor IS NOT NULL
)
SELECT cd_piezometro, count(*) FILTER (is_added) AS n_added, max(dt_inspecao) AS dt_inspecao,
       max(qt_leitura) FILTER (dt_inspecao = latest) AS qt_leitura
FROM register
LEFT JOIN (SELECT *, max(dt_inspecao) OVER (PARTITION BY cd_piezometro) AS latest FROM history) USING (cd_piezometro)
WHERE in_catalog
GROUP BY cd_piezometro
