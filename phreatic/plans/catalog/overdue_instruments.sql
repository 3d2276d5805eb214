-- uses: register, measurements
WITH report AS (SELECT max(loaded_at)::DATE FROM inspections)
SELECT r.cd_piezometro, cd_empresa, type_group, max(dt_inspecao) AS last_date,
       ((FROM report) - max(dt_inspecao))::INTEGER AS days_since
FROM register r LEFT JOIN (FROM measurements WHERE dt_inspecao <= (FROM report)) USING (cd_piezometro)
WHERE is_active
GROUP BY 1, 2, 3
HAVING last_date IS NULL OR (FROM report) - last_date > 30
