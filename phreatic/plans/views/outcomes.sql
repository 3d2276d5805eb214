-- Every message once, with the reason why it is dropped, if it is.
-- uses: sessioned, uploads, well_formed
SELECT triaged.*, flushed_at,
       CASE WHEN triaged.verdict IN ('invalid_json', 'null_photo') THEN triaged.verdict
            WHEN triaged.kind = 'photo' AND seq NOT IN (SELECT photo_seq FROM uploads) THEN 'bad_photo'
            WHEN triaged.kind != 'readings' THEN NULL
            WHEN seq != winner_seq THEN 'superseded'
            WHEN triaged.doc::VARCHAR IN ('null', 'false', '0', '0.0', '-0.0', '""') THEN 'falsy_envelope'
            WHEN seq NOT IN (SELECT seq FROM well_formed WHERE in_log) THEN 'bad_envelope' END AS reject_reason
FROM triaged LEFT JOIN sessioned USING (seq)
