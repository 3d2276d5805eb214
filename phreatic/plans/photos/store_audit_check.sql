WITH files AS (
    SELECT feed, file_name, count(audit_id) AS n_audit_rows, count(DISTINCT nullif(cd_piezometro, 0)) AS n_codes,
           last(audit_id ORDER BY inserted_at, audit_id) AS last_audit_id, max(octet_length(content)) AS size_bytes
    FROM stored_photos FULL JOIN (SELECT *, nm_arquivo AS file_name FROM photo_audit) USING (feed, file_name)
    GROUP BY ALL
)
SELECT feed, file_name,
       CASE WHEN n_audit_rows = 0 THEN 'unaudited' WHEN size_bytes IS NULL THEN 'missing_file'
            WHEN n_codes > 1 THEN 'conflicting' WHEN n_audit_rows > 1 THEN 'reuploaded' ELSE 'ok' END AS file_state,
       n_audit_rows, n_codes, last_audit_id, size_bytes
FROM files
