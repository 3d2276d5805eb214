-- uses: fates, delivered
SELECT photo_seq, p.feed, photo_id, r.envelope_seq, r.category, r.reading_pos, coalesce(r.cd_piezometro, 0) AS cd_piezometro,
       (epoch_us(p.ts) - epoch_us(r.ts)) // 1000 AS delay_ms,
       'http://photos.example:3001/ver-fotos/' || photo_id || '.jpg' AS caminho_imagem
FROM fates p JOIN delivered r ON fate = 'pending' AND r.feed = p.feed AND reading_id = photo_id
QUALIFY row_number() OVER (
    PARTITION BY photo_seq ORDER BY r.ts DESC, r.envelope_seq DESC, category_pos DESC, r.reading_pos DESC) = 1
