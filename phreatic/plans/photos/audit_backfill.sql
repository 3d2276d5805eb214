-- uses: all_readings
SELECT s.feed, file_name AS nm_arquivo, envelope_seq, coalesce(cd_piezometro, 0) AS cd_piezometro,
       'http://photos.example:3001/ver-fotos/' || file_name AS caminho_completo, modified_at AS inserted_at
FROM stored_photos s JOIN all_readings r ON NOT in_log AND r.feed = s.feed AND reading_id || '.jpg' = file_name
WHERE NOT EXISTS (FROM photo_audit a WHERE a.feed = s.feed AND a.nm_arquivo = s.file_name)
QUALIFY row_number() OVER (PARTITION BY s.feed, file_name ORDER BY envelope_seq, category_pos, reading_pos) = 1
