-- Every accepted message with its session.
-- uses: triaged
SELECT *,
       max(ts) OVER in_session + INTERVAL 2 SECONDS AS flushed_at,
       (max((ts, seq)) FILTER (kind = 'readings') OVER in_session)[2] AS winner_seq
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY feed ORDER BY ts, seq) + 1 AS session_no
    FROM (
        SELECT *, ts > lag(ts) OVER (PARTITION BY feed ORDER BY ts, seq) + INTERVAL 2 SECONDS AS opens
        FROM triaged
        WHERE verdict = 'accepted'
    )
)
WINDOW in_session AS (PARTITION BY feed, session_no)
