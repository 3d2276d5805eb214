-- uses: triaged
WITH timed AS (
    SELECT feed, kind, epoch_us(max(ts) OVER (ORDER BY seq)) - epoch_us(ts) AS late_us FROM triaged
)
SELECT allowance_s, count(feed) AS n_late, count(*) FILTER (kind = 'readings') AS n_late_readings,
       count(*) FILTER (kind = 'photo') AS n_late_photos, count(DISTINCT feed) AS n_feeds
FROM (SELECT unnest([0, 2, 60, 3600, 86400, 604800]) AS allowance_s)
LEFT JOIN timed ON late_us > allowance_s::BIGINT * 1000000
GROUP BY allowance_s
