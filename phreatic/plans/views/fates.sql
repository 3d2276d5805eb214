-- Every usable photo with what came first: a flush of a reading with its id, or a newer photo.
-- uses: uploads, delivered
SELECT p.*, r.envelope_seq, r.category, r.reading_pos, r.cd_piezometro,
       coalesce(r.flushed_at, p.next_ts) AS settled_at,
       CASE WHEN r.flushed_at IS NOT NULL THEN 'consumed' WHEN next_ts IS NOT NULL THEN 'replaced' ELSE 'pending' END AS fate
FROM (SELECT *, lead(ts) OVER (PARTITION BY feed, photo_id ORDER BY ts, photo_seq) AS next_ts FROM uploads) p
LEFT JOIN delivered r
  ON r.feed = p.feed AND r.reading_id = p.photo_id
 AND r.flushed_at >= p.ts AND r.flushed_at < coalesce(p.next_ts, 'infinity')
QUALIFY row_number() OVER (PARTITION BY photo_seq ORDER BY r.flushed_at, category_pos, reading_pos) = 1
