-- uses: uploads
SELECT feed, photo_id, last(photo_seq ORDER BY ts, photo_seq) AS photo_seq, max(ts) AS ts,
       last(octet_length(content) ORDER BY ts, photo_seq) AS size_bytes,
       count(*) AS n_uploads, count(DISTINCT content) AS n_contents
FROM uploads
GROUP BY feed, photo_id
