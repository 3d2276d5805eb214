-- uses: triaged, uploads
SELECT seq, t.feed, t.photo_id || '.jpg' AS file_name, content IS NOT NULL AS usable,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM triaged t LEFT JOIN uploads ON seq = photo_seq
WHERE kind = 'photo' AND verdict = 'accepted'
