-- uses: attempts
SELECT arg_min(attempt_id, place) AS first_attempt_id, min(attempted_at) AS started_at, max(attempted_at) AS last_failure_at,
       last(next_at ORDER BY place) AS recovered_at, count(*) AS n_failures, count(*) - count(http_status) AS n_unanswered,
       count(DISTINCT envelope_seq) AS n_envelopes
FROM (
    SELECT *, row_number() OVER (ORDER BY attempted_at, attempt_id) AS place,
           row_number() OVER (PARTITION BY ok ORDER BY attempted_at, attempt_id) AS place_among_like,
           lead(attempted_at) OVER (ORDER BY attempted_at, attempt_id) AS next_at
    FROM attempts
)
WHERE NOT ok
GROUP BY place - place_among_like
HAVING count(*) >= 3
