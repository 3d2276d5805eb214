-- The readings of the envelopes that win their session.
-- uses: all_readings, sessioned
SELECT r.*, s.flushed_at
FROM all_readings r JOIN sessioned s ON r.in_log AND r.envelope_seq = s.seq AND s.seq = s.winner_seq
