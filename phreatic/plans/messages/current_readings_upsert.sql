-- uses: delivered
SELECT feed, reading_id, envelope_seq, cd_piezometro, valor, count(*) OVER same_id AS n_versions,
       min(ts) OVER same_id AS first_ts, ts AS last_ts
FROM delivered
WHERE reading_id NOT IN ('undefined', 'null', '')
WINDOW same_id AS (PARTITION BY feed, reading_id)
QUALIFY row_number() OVER (same_id ORDER BY ts DESC, envelope_seq DESC, category_pos DESC, reading_pos DESC) = 1
