-- uses: triaged
SELECT seq, feed, ts, topic, kind, photo_id FROM triaged
