WITH RECURSIVE orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter
    FROM orders, (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter,
           string_split(filter_order, '')[:step - 1] AS earlier
    FROM orders, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
), judged AS (
    SELECT doc_id, coalesce(lang, '') AS part,
           [name FOR name IN [
               IF(len(words) < 100, 'A', NULL),
               IF(100 * len(list_distinct(words)) < 80 * len(words), 'B', NULL),
               IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', NULL),
               IF(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
               IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)] IF name IS NOT NULL] AS failed
    FROM (
        SELECT *, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
        FROM (SELECT doc_id, lang, coalesce(text, '') AS body FROM documents)
    )
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
           count(*) FILTER (fails AND NOT is_gone) AS removed,
           count(*) FILTER (fails AND is_gone) AS redundant,
           count(*) FILTER (failed = [letter]) AS unique_fails,
           count(*) FILTER (fails AND NOT is_gone AND quality = 1) AS good_lost,
           count(*) FILTER (fails AND NOT is_gone AND toxic = 1) AS toxic_lost
    FROM (
        SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS is_gone
        FROM judged LEFT JOIN labels USING (doc_id), steps
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
