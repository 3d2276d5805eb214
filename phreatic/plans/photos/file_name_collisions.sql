SELECT file_name, count(*) AS n_feeds, count(DISTINCT content) AS n_contents, winner_feed,
       count(*) FILTER (content != winner_content) AS n_lost
FROM (
    SELECT *, first(feed) OVER newest_first AS winner_feed, first(content) OVER newest_first AS winner_content
    FROM stored_photos
    WINDOW newest_first AS (PARTITION BY file_name ORDER BY modified_at DESC, feed DESC)
)
GROUP BY file_name, winner_feed
HAVING count(*) > 1
