-- uses: records
WITH owned AS (
    SELECT a.*
    FROM photo_audit a JOIN stored_photos s ON s.feed = a.feed AND file_name = nm_arquivo
    QUALIFY row_number() OVER (PARTITION BY a.feed, nm_arquivo ORDER BY inserted_at DESC, audit_id DESC) = 1
        AND cd_piezometro != 0
)
SELECT cd_piezometro, dt_inspecao, qt_leitura, count(audit_id) AS n_photos,
       last(feed ORDER BY inserted_at, audit_id) AS feed, last(nm_arquivo ORDER BY inserted_at, audit_id) AS file_name,
       max(inserted_at) AS photo_at
FROM records LEFT JOIN owned USING (cd_piezometro)
WHERE in_catalog
GROUP BY 1, 2, 3
