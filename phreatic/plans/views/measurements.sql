-- The inspections that have a code and a date. A reading that is not finite counts as null.
SELECT cd_inspecao_piezometro AS cd_piezometro, dt_inspecao,
       CASE WHEN isfinite(qt_leitura) THEN qt_leitura END AS qt_leitura, loaded_at
FROM inspections
WHERE cd_inspecao_piezometro IS NOT NULL AND dt_inspecao IS NOT NULL
