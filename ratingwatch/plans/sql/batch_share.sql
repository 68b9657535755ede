WITH c AS (SELECT batch_id, count(*) AS n, CASE WHEN regexp_full_match(batch_id, 'batch_w[0-9]+') THEN TRY_CAST(substr(batch_id, 8) AS INTEGER) END AS bn FROM ratings_buffer WHERE batch_id IS NOT NULL GROUP BY batch_id)
SELECT batch_id, CAST(n AS BIGINT) AS count, CAST(sum(n) OVER () AS BIGINT) AS total,
       CAST(sum(n) OVER (ORDER BY bn IS NULL, bn, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total,
       round(100.0 * n / sum(n) OVER (), 2) AS percent
FROM c ORDER BY bn IS NULL, bn, batch_id
