-- The well-formed envelopes of the log and of the outbox, with the names and values of their categories.
-- uses: triaged
SELECT *
FROM (
    SELECT in_log, seq, feed, ts, json_keys(doc, '$.Campo') AS names, json_extract(doc, '$.Campo.*') AS categories
    FROM (
        SELECT true AS in_log, seq, feed, ts, doc FROM triaged WHERE kind = 'readings'
        UNION ALL
        SELECT false, envelope_seq, feed, flushed_at, json(CASE WHEN json_valid(payload) THEN payload END) FROM outbox
    )
    WHERE json_type(doc, '$.Campo') = 'OBJECT'
)
WHERE false NOT IN [
    CASE WHEN json_type(category) = 'ARRAY' THEN list_has_all(['OBJECT'], json_type(category, '$[*]'))
         ELSE coalesce(category::VARCHAR, 'null') IN ('null', 'false', '0', '0.0', '-0.0', '""') END
    FOR category IN categories]
