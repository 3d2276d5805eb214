-- uses: all_readings
SELECT feed, envelope_seq, category, category_pos, reading_pos, reading_id, cd_piezometro, valor, own_path, has_foto,
       len(list_distinct(json_keys(reading)))::INTEGER AS n_fields
FROM all_readings
WHERE in_log
