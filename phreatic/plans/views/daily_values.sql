-- Each code's largest reading per date.
-- uses: measurements
SELECT cd_piezometro, dt_inspecao, max(qt_leitura) AS qt_leitura
FROM measurements
WHERE qt_leitura IS NOT NULL
GROUP BY ALL
