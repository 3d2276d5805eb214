-- uses: measurements
SELECT cd_piezometro, count(*) AS n_days, min(dt_inspecao) AS first_date, max(dt_inspecao) AS last_date,
       median(gap)::DOUBLE AS median_gap, max(gap)::INTEGER AS max_gap,
       first(dt_inspecao ORDER BY gap DESC, dt_inspecao) FILTER (gap IS NOT NULL) AS max_gap_start
FROM (
    SELECT *, lead(dt_inspecao) OVER (PARTITION BY cd_piezometro ORDER BY dt_inspecao) - dt_inspecao AS gap
    FROM (SELECT DISTINCT cd_piezometro, dt_inspecao FROM measurements)
)
GROUP BY cd_piezometro
