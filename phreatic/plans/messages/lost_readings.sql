-- uses: all_readings, sessioned, delivered
SELECT r.feed, reading_id, count(*) OVER same_id AS n_occurrences, envelope_seq, cd_piezometro, valor,
       winner_seq AS replaced_by
FROM (FROM all_readings ANTI JOIN delivered USING (feed, reading_id)) r
JOIN sessioned s ON in_log AND envelope_seq = seq
WINDOW same_id AS (PARTITION BY r.feed, reading_id)
QUALIFY row_number() OVER (same_id ORDER BY r.ts DESC, envelope_seq DESC, category_pos DESC, reading_pos DESC) = 1
