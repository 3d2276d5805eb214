-- uses: attempts
SELECT envelope_seq, feed, count(attempt_id) AS n_attempts, max(attempted_at) AS last_attempt_at,
       last(http_status ORDER BY attempted_at, attempt_id) AS last_status, superseded
FROM (SELECT *, envelope_seq < max(envelope_seq) OVER (PARTITION BY feed) AS superseded FROM outbox)
LEFT JOIN attempts USING (envelope_seq)
GROUP BY envelope_seq, feed, superseded
HAVING count(*) FILTER (ok) = 0
