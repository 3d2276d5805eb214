SELECT audit_id, regexp_replace(a.caminho_completo, '[^/]*$', '') AS old_base, url AS caminho_completo,
       CASE WHEN a.caminho_completo IS NULL THEN 'filled' WHEN a.caminho_completo = url THEN 'unchanged'
            ELSE 'rewritten' END AS action
FROM (SELECT *, 'http://photos.example:3001/ver-fotos/' || nm_arquivo AS url FROM photo_audit) a
