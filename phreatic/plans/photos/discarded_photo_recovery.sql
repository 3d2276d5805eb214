-- uses: all_readings, uploads
WITH candidates AS (
    SELECT feed, reading_id AS id, 'inline' AS source, ts, envelope_seq AS seq, category_pos, reading_pos,
           reading ->> '$.foto' AS url
    FROM all_readings
    WHERE in_log AND json_type(reading, '$.foto') = 'VARCHAR'
    UNION ALL
    SELECT feed, photo_id, 'upload', ts, seq, 0, 0, doc ->> '$.fotoBase64'
    FROM triaged
    WHERE kind = 'photo' AND json_type(doc, '$.fotoBase64') = 'VARCHAR'
), spelled AS (
    SELECT *, translate(substr(url, instr(url, ',') + 1), '-_' || chr(10) || chr(13), '+/') AS letters
    FROM candidates
    WHERE regexp_matches(url, '^data:[^,]*;base64,')
), sound AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY feed, id) AS n_candidates
    FROM spelled
    WHERE letters != '' AND regexp_full_match(letters, '([[:alnum:]+/]{4})*([[:alnum:]+/]{2}(==)?|[[:alnum:]+/]{3}=?)?')
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY ts DESC, seq DESC, category_pos DESC, reading_pos DESC) = 1
)
SELECT feed, id || '.jpg' AS file_name, n_candidates, source, seq,
       octet_length(content) AS size_bytes, sha256(content) AS sha256,
       IF(EXISTS (FROM stored_photos s WHERE s.feed = c.feed AND s.file_name = c.id || '.jpg')
          OR EXISTS (FROM uploads p WHERE p.feed = c.feed AND p.photo_id = c.id), 'redundant', 'recovered') AS action
FROM (SELECT *, from_base64(letters || repeat('=', (4 - length(letters) % 4) % 4)) AS content FROM sound) c
