-- uses: register, linked
SELECT cd_piezometro, count(feed) AS n_readings, count(DISTINCT feed) AS n_feeds, count(*) FILTER (has_file) AS n_linked,
       count(*) FILTER (has_foto AND NOT has_file) AS n_missing, n_linked / nullif(n_readings, 0) AS coverage
FROM register LEFT JOIN linked USING (cd_piezometro)
WHERE in_catalog
GROUP BY cd_piezometro
