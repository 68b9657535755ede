WITH present AS (SELECT DISTINCT batch_id FROM ratings_buffer WHERE batch_id IS NOT NULL),
nn AS (SELECT CAST(min(n) AS INTEGER) AS n FROM range(1, 9) t(n) WHERE 'batch_w' || n NOT IN (SELECT batch_id FROM present))
SELECT n AS next_n, CASE WHEN n IS NOT NULL THEN 'batch_w' || n END AS batch_id FROM nn
