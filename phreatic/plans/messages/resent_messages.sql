-- uses: triaged, uploads, well_formed
SELECT seq, feed, kind, first(seq) OVER (same ORDER BY ts, seq) AS first_seq,
       (epoch_us(ts) - epoch_us(min(ts) OVER same)) // 1000 AS delay_ms, count(*) OVER same AS n_sends
FROM triaged
WHERE seq IN (SELECT photo_seq FROM uploads UNION SELECT seq FROM well_formed WHERE in_log)
WINDOW same AS (PARTITION BY feed, topic, payload)
QUALIFY seq != first_seq
