-- uses: sessioned
SELECT feed, min(ts) AS started_at, max(ts) AS ended_at, flushed_at, winner_seq AS envelope_seq
FROM sessioned
WHERE winner_seq IS NOT NULL
GROUP BY ALL
