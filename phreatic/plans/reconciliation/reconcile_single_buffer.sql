-- uses: triaged, all_readings, uploads
WITH numbered AS (
    SELECT seq, ts, kind, count(*) FILTER (opens) OVER (ORDER BY ts, seq) AS session_no
    FROM (
        SELECT *, ts > lag(ts) OVER (ORDER BY ts, seq) + INTERVAL 2 SECONDS AS opens FROM triaged WHERE verdict = 'accepted'
    )
), winners AS (
    FROM numbered WHERE kind = 'readings' QUALIFY row_number() OVER (PARTITION BY session_no ORDER BY ts DESC, seq DESC) = 1
), events AS (
    SELECT session_no, 0 AS step, photo_id AS reading_id, uploads.ts, photo_seq, feed AS photo_feed
    FROM uploads JOIN numbered ON photo_seq = seq
    UNION ALL BY NAME
    SELECT session_no, 1 AS step, all_readings.* FROM all_readings JOIN winners ON in_log AND envelope_seq = seq
)
SELECT feed, envelope_seq, category, reading_pos, reading_id,
       CASE WHEN lag(step) OVER in_turn = 0 THEN 'fresh'
            WHEN min(step) OVER in_turn = 0 OR reading_id || '.jpg' IN (SELECT file_name FROM stored_photos) THEN 'stored'
            WHEN own_path IS NOT NULL THEN 'carried' ELSE 'none' END AS origin,
       lag(photo_seq) OVER in_turn AS photo_seq, lag(photo_feed) OVER in_turn AS photo_feed
FROM events
WINDOW in_turn AS (PARTITION BY reading_id ORDER BY session_no, step, ts, photo_seq, category_pos, reading_pos)
QUALIFY step = 1
