-- The inspections on each code's latest date.
-- uses: measurements
SELECT *
FROM measurements m
WHERE dt_inspecao = (SELECT max(dt_inspecao) FROM measurements WHERE cd_piezometro = m.cd_piezometro)
