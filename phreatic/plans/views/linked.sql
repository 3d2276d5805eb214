-- The delivered readings with whether their feed has had their photo by the time of the flush.
-- uses: delivered, uploads
SELECT r.*,
       EXISTS (FROM stored_photos s WHERE s.feed = r.feed AND s.file_name = r.reading_id || '.jpg')
       OR EXISTS (FROM uploads p WHERE p.feed = r.feed AND p.photo_id = r.reading_id AND p.ts <= r.flushed_at) AS has_file
FROM delivered r
