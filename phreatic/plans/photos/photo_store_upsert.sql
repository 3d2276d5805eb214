-- uses: fates
WITH written AS (
    SELECT feed, photo_id || '.jpg' AS file_name, count(*) AS n, arg_max(photo_seq, settled_at) AS photo_seq,
           arg_max(content, settled_at) AS upload
    FROM fates
    WHERE fate = 'consumed'
    GROUP BY ALL
)
SELECT feed, file_name, CASE WHEN n IS NULL THEN 'kept' WHEN content IS NULL THEN 'created' ELSE 'replaced' END AS action,
       coalesce(n, 0) AS n_writes, photo_seq, octet_length(coalesce(upload, content)) AS size_bytes,
       sha256(coalesce(upload, content)) AS sha256
FROM stored_photos FULL JOIN written USING (feed, file_name)
