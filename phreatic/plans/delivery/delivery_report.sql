-- uses: attempts
WITH envelopes AS (
    SELECT flushed_at, count(attempt_id) AS n_attempts, count(*) FILTER (ok) AS n_successes,
           first(ok ORDER BY attempted_at, attempt_id) AS at_once,
           floor((epoch_us(min(attempted_at) FILTER (ok)) - epoch_us(flushed_at)) / 1000)::BIGINT AS delay_ms
    FROM outbox LEFT JOIN attempts USING (envelope_seq)
    GROUP BY envelope_seq, flushed_at
)
SELECT flushed_at::DATE AS flush_date, count(*) AS n_envelopes, count(*) FILTER (n_attempts = 0) AS n_untried,
       count(*) FILTER (n_successes > 0) AS n_delivered, count(*) FILTER (at_once) AS n_first_try,
       count(*) FILTER (n_successes > 1) AS n_doubled, median(delay_ms)::DOUBLE AS median_delay_ms,
       max(delay_ms) AS max_delay_ms
FROM envelopes
GROUP BY 1
