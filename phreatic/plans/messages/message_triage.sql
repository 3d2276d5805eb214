-- uses: triaged
SELECT seq, feed, kind, verdict, photo_id FROM triaged
