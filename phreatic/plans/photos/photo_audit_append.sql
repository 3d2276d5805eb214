-- uses: fates
SELECT 'existing' AS source, audit_id AS source_id, feed, cd_piezometro, nm_arquivo, caminho_completo FROM photo_audit
UNION ALL
SELECT 'new', photo_seq, feed, coalesce(cd_piezometro, 0), photo_id || '.jpg',
       'http://photos.example:3001/ver-fotos/' || photo_id || '.jpg'
FROM fates
WHERE fate = 'consumed'
