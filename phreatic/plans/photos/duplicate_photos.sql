SELECT feed, file_name, sha256(content) AS sha256, count(*) OVER (PARTITION BY content) AS n_copies,
       row_number() OVER (PARTITION BY content ORDER BY modified_at, feed, file_name) = 1 AS is_original,
       (SELECT count(DISTINCT nullif(cd_piezometro, 0))
        FROM stored_photos s JOIN photo_audit a ON a.feed = s.feed AND a.nm_arquivo = s.file_name
        WHERE s.content = stored_photos.content) AS n_instruments
FROM stored_photos
WHERE octet_length(content) > 0
QUALIFY n_copies > 1
