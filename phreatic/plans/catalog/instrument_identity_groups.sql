-- uses: register
WITH RECURSIVE labels AS (
    SELECT cd_piezometro, cd_empresa, field, lower(label) AS label
    FROM register UNPIVOT (label FOR field IN (id_piezometro, nm_piezometro))
    WHERE label != ''
), reached AS (
    SELECT cd_piezometro AS origin, cd_piezometro FROM register
    UNION
    SELECT origin, other.cd_piezometro
    FROM reached JOIN labels USING (cd_piezometro) JOIN labels other USING (cd_empresa, field, label)
)
SELECT origin AS cd_piezometro, min(reached.cd_piezometro) AS group_code, count(*) AS group_size,
       max(reached.cd_piezometro) FILTER (is_active) AS current_code
FROM reached JOIN register USING (cd_piezometro)
GROUP BY origin
