-- uses: register, daily_values
SELECT cd_empresa, type_group,
       CASE WHEN month_label IS NOT NULL THEN 'month' WHEN year_label IS NOT NULL THEN 'year' ELSE 'total' END AS grain,
       coalesce(month_label, year_label, 'all') AS period_label,
       count(*) AS n_values, count(DISTINCT cd_piezometro) AS n_instruments,
       min(qt_leitura) AS min_reading, avg(qt_leitura) AS mean_reading, max(qt_leitura) AS max_reading
FROM (SELECT *, strftime(dt_inspecao, '%Y') AS year_label, strftime(dt_inspecao, '%Y-%m') AS month_label FROM daily_values)
JOIN register USING (cd_piezometro)
WHERE is_active AND cd_empresa IS NOT NULL
GROUP BY cd_empresa, type_group, ROLLUP (year_label, month_label)
