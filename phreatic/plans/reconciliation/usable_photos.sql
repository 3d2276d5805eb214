-- uses: uploads
SELECT photo_seq, feed, photo_id, ts, octet_length(content) AS size_bytes FROM uploads
