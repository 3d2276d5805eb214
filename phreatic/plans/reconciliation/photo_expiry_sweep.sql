-- uses: fates
SELECT lifetime_s, count(*) FILTER (fate = 'consumed') AS n_lost, count(*) FILTER (fate = 'pending') AS n_freed,
       coalesce(sum(octet_length(content)) FILTER (fate = 'pending'), 0)::BIGINT AS freed_bytes
FROM (SELECT unnest([60, 600, 3600, 86400, 604800, 2592000]) AS lifetime_s)
LEFT JOIN (SELECT *, coalesce(settled_at, (SELECT max(ts) FROM messages)) AS waited_until FROM fates)
  ON waited_until > ts + to_seconds(lifetime_s)
GROUP BY lifetime_s
