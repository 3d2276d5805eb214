-- uses: register, measurements
WITH seen AS (
    SELECT *, local_time::DATE + (local_time::TIME > TIME '06:00')::INTEGER AS valid_from
    FROM (SELECT *, timezone('America/Sao_Paulo', timezone('UTC', loaded_at)) AS local_time FROM measurements)
    WHERE cd_piezometro IN (SELECT cd_piezometro FROM register WHERE in_catalog)
), published AS (
    SELECT DISTINCT cd_piezometro, valid_from,
           max((dt_inspecao, coalesce(qt_leitura, '-infinity'))) OVER (PARTITION BY cd_piezometro ORDER BY valid_from) AS pair
    FROM seen
), changes AS (
    FROM published QUALIFY pair IS DISTINCT FROM lag(pair) OVER (PARTITION BY cd_piezometro ORDER BY valid_from)
)
SELECT cd_piezometro, valid_from, lead(valid_from) OVER (PARTITION BY cd_piezometro ORDER BY valid_from) AS valid_to,
       pair[1] AS dt_inspecao, nullif(pair[2], '-infinity') AS qt_leitura
FROM changes
