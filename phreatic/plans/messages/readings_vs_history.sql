-- uses: delivered, daily_values
SELECT envelope_seq, category, reading_pos, r.cd_piezometro, valor, dt_inspecao AS previous_date,
       qt_leitura AS previous_reading, valor - qt_leitura AS difference
FROM delivered r ASOF LEFT JOIN daily_values d ON r.cd_piezometro = d.cd_piezometro AND r.ts::DATE > d.dt_inspecao
WHERE r.cd_piezometro IS NOT NULL AND valor IS NOT NULL
