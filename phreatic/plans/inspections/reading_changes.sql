-- uses: daily_values
SELECT *, lag(dt_inspecao) OVER by_date AS previous_date,
       (qt_leitura - lag(qt_leitura) OVER by_date) / (dt_inspecao - lag(dt_inspecao) OVER by_date) AS change_per_day,
       min(qt_leitura) OVER lookback AS prior_min, max(qt_leitura) OVER lookback AS prior_max
FROM daily_values
WINDOW by_date AS (PARTITION BY cd_piezometro ORDER BY dt_inspecao),
       lookback AS (PARTITION BY cd_piezometro ORDER BY dt_inspecao
                    RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
