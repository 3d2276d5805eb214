-- uses: daily_values
WITH centred AS (
    SELECT *, median(qt_leitura) OVER (PARTITION BY cd_piezometro) AS median_reading
    FROM daily_values
    QUALIFY count(*) OVER (PARTITION BY cd_piezometro) >= 10
), scaled AS (
    SELECT *, median(abs(qt_leitura - median_reading)) OVER (PARTITION BY cd_piezometro) AS mad FROM centred
)
SELECT *, (qt_leitura - median_reading) / (1.4826 * mad) AS score
FROM scaled
WHERE mad > 0 AND abs(score) > 3.5
