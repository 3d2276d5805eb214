-- The usable photos that waited before the log starts.
SELECT feed, photo_id, photo_seq, received_at, length(rtrim(letters, '=')) * 3 // 4 AS size_bytes
FROM (SELECT *, translate(foto_base64, '-_' || chr(10) || chr(13), '+/') AS letters FROM pending_photos)
WHERE regexp_full_match(letters, '([[:alnum:]+/]{4})*([[:alnum:]+/]{2}(==)?|[[:alnum:]+/]{3}=?)?')
