-- uses: fates
SELECT photo_seq, feed, photo_id || '.jpg' AS file_name, settled_at AS flushed_at,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM fates
WHERE fate = 'consumed'
