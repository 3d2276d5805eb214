-- uses: fates
WITH days AS (
    SELECT ts::DATE AS log_date FROM fates UNION SELECT settled_at::DATE FROM fates WHERE settled_at IS NOT NULL
)
SELECT log_date, count(*) FILTER (ts::DATE = log_date) AS n_arrived,
       count(*) FILTER (fate = 'replaced' AND settled_at::DATE = log_date) AS n_replaced,
       count(*) FILTER (fate = 'consumed' AND settled_at::DATE = log_date) AS n_consumed,
       count(*) FILTER (settled_at::DATE IS DISTINCT FROM log_date) AS n_waiting,
       coalesce(sum(octet_length(content)) FILTER (settled_at::DATE IS DISTINCT FROM log_date), 0)::BIGINT AS waiting_bytes
FROM days JOIN fates ON log_date BETWEEN ts::DATE AND coalesce(settled_at::DATE, 'infinity')
GROUP BY log_date
