-- uses: records
SELECT cd_empresa, 'site/lista/' || cd_empresa || '/' || type_group AS topic, count(*) AS n_records,
       count(*) - count(dt_inspecao) AS n_without_date, count(*) - count(qt_leitura) AS n_without_reading,
       min(dt_inspecao) AS oldest_date, max(dt_inspecao) AS newest_date, max(qt_leitura) AS max_reading
FROM records
WHERE is_active AND cd_empresa IS NOT NULL
GROUP BY cd_empresa, type_group
