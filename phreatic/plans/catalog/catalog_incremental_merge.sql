-- uses: measurements
WITH merged AS (
    SELECT DISTINCT cd_piezometro, year(loaded_at) AS load_year,
           max((dt_inspecao, coalesce(qt_leitura, '-infinity'))) OVER (PARTITION BY cd_piezometro ORDER BY year(loaded_at)) AS pair
    FROM measurements
), changes AS (
    SELECT cd_piezometro, pair, min(load_year) AS load_year FROM merged GROUP BY ALL
)
SELECT cd_piezometro, max(pair)[1] AS dt_inspecao, nullif(max(pair)[2], '-infinity') AS qt_leitura,
       count(*) AS n_changes, max(load_year)::INTEGER AS changed_year
FROM changes
GROUP BY cd_piezometro
