-- Every message once, with its kind and verdict.
SELECT *,
       CASE WHEN kind IN ('echo', 'other') THEN 'ignored'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN kind = 'photo' AND json_type(doc) = 'NULL' THEN 'null_photo'
            ELSE 'accepted' END AS verdict,
       CASE WHEN kind = 'photo' THEN string_split(topic, '/')[-1] END AS photo_id
FROM (
    SELECT *,
           CASE WHEN starts_with(topic, 'site/lista') THEN 'echo'
                WHEN contains(topic, 'leituras') THEN 'readings'
                WHEN contains(topic, 'fotos') THEN 'photo'
                ELSE 'other' END AS kind,
           json(CASE WHEN json_valid(payload) THEN payload END) AS doc
    FROM (SELECT DISTINCT * FROM messages)
)
