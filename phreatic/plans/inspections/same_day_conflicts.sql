-- uses: measurements
SELECT *
FROM (
    SELECT cd_piezometro, dt_inspecao, count(DISTINCT qt_leitura) AS n_values,
           min(qt_leitura) AS min_reading, max(qt_leitura) AS max_reading,
           last(qt_leitura ORDER BY loaded_at, qt_leitura) FILTER (qt_leitura IS NOT NULL) AS last_entered,
           dt_inspecao = max(dt_inspecao) OVER (PARTITION BY cd_piezometro) AS is_latest
    FROM measurements
    GROUP BY 1, 2
)
WHERE n_values > 1
