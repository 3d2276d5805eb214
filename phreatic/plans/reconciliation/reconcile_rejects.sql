-- uses: outcomes
SELECT seq, feed, ts, topic, reject_reason FROM outcomes WHERE reject_reason IS NOT NULL
