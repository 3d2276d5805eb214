-- A photo from before the log goes to the first reading with its id, unless an upload has replaced it.
-- Either way the later readings find a file.
-- uses: reconciled, left_waiting
SELECT r.feed, envelope_seq, category, reading_pos, reading_id,
       CASE WHEN w.photo_seq IS NULL OR origin = 'fresh' THEN origin WHEN turn = 1 THEN 'fresh' ELSE 'stored' END AS origin,
       CASE WHEN r.photo_seq IS NOT NULL THEN 'messages'
            WHEN w.photo_seq IS NOT NULL AND turn = 1 THEN 'pending_photos' END AS photo_source,
       coalesce(r.photo_seq, CASE WHEN turn = 1 THEN w.photo_seq END) AS photo_seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, reading_id ORDER BY flushed_at, category_pos, reading_pos) AS turn
    FROM reconciled
) r LEFT JOIN left_waiting w ON w.feed = r.feed AND w.photo_id = r.reading_id
