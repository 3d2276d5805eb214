-- uses: linked
SELECT feed, envelope_seq, category, reading_pos, reading_id, own_path,
       CASE WHEN has_file THEN 'http://photos.example:3001/ver-fotos/' || reading_id || '.jpg'
            ELSE own_path END AS caminho_imagem
FROM linked
