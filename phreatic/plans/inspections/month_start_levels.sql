-- uses: daily_values
SELECT cd_piezometro, dt_inspecao + elapsed::INTEGER AS month_start,
       CASE WHEN elapsed = 0 THEN qt_leitura ELSE qt_leitura + rise * elapsed / span END AS reading_level,
       elapsed > 0 AS interpolated
FROM (
    SELECT *, unnest(range(CASE WHEN span <= 120 THEN span ELSE 1 END)) AS elapsed
    FROM (
        SELECT *, lead(dt_inspecao) OVER by_date - dt_inspecao AS span, lead(qt_leitura) OVER by_date - qt_leitura AS rise
        FROM daily_values
        WINDOW by_date AS (PARTITION BY cd_piezometro ORDER BY dt_inspecao)
    )
)
WHERE day(month_start) = 1
