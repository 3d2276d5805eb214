-- uses: file_versions
SELECT feed, file_name, CASE WHEN bool_and(stays) THEN 'kept' WHEN bool_or(stays) THEN 'restored' ELSE 'removed' END AS action,
       count(*) FILTER (NOT stays) AS n_undone,
       first(photo_seq ORDER BY written_at DESC NULLS LAST) FILTER (stays) AS photo_seq,
       first(sha256(content) ORDER BY written_at DESC NULLS LAST) FILTER (stays) AS sha256
FROM (SELECT *, coalesce(written_at < '2025-04-01', true) AS stays FROM file_versions)
GROUP BY feed, file_name
