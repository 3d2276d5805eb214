SELECT feed, file_name, CASE WHEN ends_with(file_name, '.jpg') THEN left(file_name, -4) END AS photo_id,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM stored_photos
WHERE true NOT IN [
    level IN ('', '.', '..') OR strlen(level) > 255 OR contains(level, '/') OR contains(level, chr(0))
    FOR level IN [feed, file_name]]
