-- uses: daily_values
SELECT cd_piezometro, min(dt_inspecao) AS first_date, max(dt_inspecao) AS last_date, count(*) AS n_days, qt_leitura,
       min(from_end) = 1 AS is_ongoing
FROM (
    SELECT *, row_number() OVER (PARTITION BY cd_piezometro ORDER BY dt_inspecao DESC) AS from_end,
           row_number() OVER (PARTITION BY cd_piezometro, qt_leitura ORDER BY dt_inspecao DESC) AS among_equal
    FROM daily_values
)
GROUP BY cd_piezometro, qt_leitura, from_end - among_equal
HAVING count(*) >= 5
