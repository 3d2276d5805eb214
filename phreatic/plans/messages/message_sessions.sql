-- uses: sessioned
SELECT seq, feed, kind, session_no, flushed_at, seq IS NOT DISTINCT FROM winner_seq AS is_last_envelope FROM sessioned
