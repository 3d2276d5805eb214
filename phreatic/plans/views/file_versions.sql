-- Every version of each file whose name can be a path: as it was stored, and as each consumed photo wrote it.
-- uses: fates
SELECT *
FROM (
    SELECT feed, photo_id || '.jpg' AS file_name, settled_at AS written_at, photo_seq, content
    FROM fates
    WHERE fate = 'consumed'
    UNION ALL
    SELECT feed, file_name, NULL, NULL, content FROM stored_photos
)
WHERE true NOT IN [
    level IN ('', '.', '..') OR strlen(level) > 255 OR contains(level, '/') OR contains(level, chr(0))
    FOR level IN [feed, file_name]]
