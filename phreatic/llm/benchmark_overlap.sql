WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), phrases AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[place:place + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM split WHERE doc_id IS NULL)
    WHERE len(words) > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE doc_id IS NOT NULL
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
), candidates AS (
    SELECT doc_id, place, width, array_to_string(ahead[1:width], ' ') AS phrase
    FROM windows, (SELECT DISTINCT width FROM phrases)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM candidates JOIN phrases USING (width, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
