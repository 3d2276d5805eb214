-- uses: latest_rows
SELECT DISTINCT cd_piezometro, dt_inspecao FROM latest_rows
