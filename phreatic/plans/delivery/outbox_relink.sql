-- uses: all_readings
SELECT r.feed, envelope_seq, category, reading_pos, reading_id, own_path AS old_path, coalesce(url, own_path) AS new_path,
       CASE WHEN url = own_path THEN 'ok' WHEN url != own_path THEN 'moved' WHEN url IS NOT NULL THEN 'added'
            WHEN own_path IS NULL THEN 'none' WHEN contains(own_path, '/ver-fotos/') THEN 'dead'
            ELSE 'carried' END AS link_state
FROM all_readings r
LEFT JOIN (SELECT *, 'http://photos.example:3001/ver-fotos/' || file_name AS url FROM stored_photos) s
  ON s.feed = r.feed AND file_name = reading_id || '.jpg'
WHERE NOT in_log
