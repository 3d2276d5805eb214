-- uses: triaged, uploads, well_formed
SELECT seq, feed, ts, kind, verdict,
       CASE WHEN verdict != 'accepted' THEN verdict
            WHEN seq IN (SELECT photo_seq FROM uploads UNION SELECT seq FROM well_formed WHERE in_log) THEN NULL
            WHEN kind = 'photo' THEN 'bad_photo'
            WHEN doc::VARCHAR IN ('null', 'false', '0', '0.0', '-0.0', '""') THEN 'falsy_envelope'
            ELSE 'bad_envelope' END AS defect
FROM triaged
WHERE verdict != 'ignored'
