-- uses: fates
SELECT photo_seq, feed, photo_id, fate, envelope_seq, settled_at, (epoch_us(settled_at) - epoch_us(ts)) // 1000 AS wait_ms
FROM fates
