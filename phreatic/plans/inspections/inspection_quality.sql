SELECT date_trunc('month', loaded_at)::DATE AS load_month,
       CASE WHEN cd_inspecao_piezometro IS NULL THEN 'no_code'
            WHEN NOT is_known THEN 'unknown_instrument'
            WHEN dt_inspecao IS NULL THEN 'no_date'
            WHEN dt_inspecao > loaded_at::DATE THEN 'future_date'
            WHEN qt_leitura IS NULL OR NOT isfinite(qt_leitura) THEN 'no_reading'
            WHEN copy_no > 1 THEN 'repeat'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows, count(DISTINCT cd_inspecao_piezometro) AS n_codes
FROM (
    SELECT *, cd_inspecao_piezometro IN (SELECT cd_piezometro FROM instruments) AS is_known,
           row_number() OVER (PARTITION BY cd_inspecao_piezometro, dt_inspecao, qt_leitura, loaded_at) AS copy_no
    FROM inspections
)
GROUP BY ALL
