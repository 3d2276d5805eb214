-- uses: outcomes, delivered
SELECT feed, ts::DATE AS log_date, count(*) AS n_messages,
       count(*) FILTER (verdict = 'ignored') AS n_ignored,
       count(*) FILTER (kind = 'readings' AND reject_reason IS NULL) AS n_delivered,
       count(*) FILTER (reject_reason = 'superseded') AS n_superseded,
       count(*) FILTER (kind = 'photo' AND reject_reason IS NULL) AS n_photos,
       count(*) FILTER (reject_reason != 'superseded') AS n_rejected,
       coalesce(sum(n), 0)::BIGINT AS n_readings, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM outcomes LEFT JOIN (SELECT envelope_seq AS seq, count(*) AS n FROM delivered GROUP BY 1) USING (seq)
GROUP BY 1, 2
