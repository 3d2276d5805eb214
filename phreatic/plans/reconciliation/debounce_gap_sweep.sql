-- uses: triaged, all_readings, uploads
WITH paused AS (
    SELECT seq, feed, ts, kind, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY feed ORDER BY ts, seq)) AS pause_us
    FROM triaged
    WHERE verdict = 'accepted'
), numbered AS (
    SELECT *, count(*) FILTER (pause_us > gap_ms * 1000) OVER (PARTITION BY gap_ms, feed ORDER BY ts, seq) AS session_no
    FROM (SELECT *, unnest([500, 1000, 2000, 5000, 10000, 60000]) AS gap_ms FROM paused)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY gap_ms, feed, session_no, kind ORDER BY ts DESC, seq DESC) = 1 AS is_last,
           seq IN (SELECT seq FROM well_formed WHERE in_log) AS is_sound
    FROM numbered
), events AS (
    SELECT gap_ms, uploads.feed, photo_id AS id, session_no, 0 AS step FROM uploads JOIN ranked ON photo_seq = seq
    UNION
    SELECT gap_ms, ranked.feed, reading_id, session_no, 1 FROM all_readings JOIN ranked ON in_log AND is_last AND envelope_seq = seq
), followed AS (
    SELECT *, lead(step) OVER (PARTITION BY gap_ms, feed, id ORDER BY session_no, step) AS next_step FROM events
)
SELECT gap_ms, count(DISTINCT (feed, session_no)) AS n_sessions, count(*) FILTER (is_last AND is_sound) AS n_delivered,
       count(*) FILTER (kind = 'readings' AND NOT is_last) AS n_superseded,
       (SELECT count(*) FROM followed WHERE gap_ms = ranked.gap_ms AND step = 0 AND next_step = 1) AS n_consumed,
       (SELECT count(*) FROM followed WHERE gap_ms = ranked.gap_ms AND step = 0 AND next_step IS NULL) AS n_pending
FROM ranked
GROUP BY gap_ms
