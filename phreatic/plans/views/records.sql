-- Every instrument with its topic and latest reading.
-- uses: register, latest_rows
SELECT register.*, 'site/lista/' || type_group AS topic,
       max(dt_inspecao) AS dt_inspecao, max(qt_leitura) AS qt_leitura
FROM register LEFT JOIN latest_rows USING (cd_piezometro)
GROUP BY ALL
