-- uses: register, latest_rows
SELECT cd_piezometro, dt_inspecao, qt_leitura, loaded_at
FROM register LEFT JOIN latest_rows USING (cd_piezometro)
WHERE in_catalog
