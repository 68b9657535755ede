WITH present AS (SELECT DISTINCT batch_id FROM ratings_buffer WHERE batch_id IS NOT NULL),
nn AS (SELECT min(n) AS n FROM range(1, 9) t(n) WHERE 'batch_w' || n NOT IN (SELECT batch_id FROM present)),
f AS (SELECT i.* FROM incoming_ratings i, nn WHERE i.file_name = 'batch_w' || nn.n || '.parquet'),
flag AS (SELECT count(batch_id) = 0 AS all_null FROM f),
s AS (SELECT userId, movieId, rating, "timestamp",
             CASE WHEN all_null THEN 'batch_w' || nn.n ELSE batch_id END AS batch_id, nn.n,
             TIMESTAMP '2024-06-05 00:00:00' AS ingested_at FROM f, flag, nn)
SELECT userId, movieId, rating, "timestamp", batch_id, ingested_at, CAST(NULL AS DOUBLE) AS predicted_rating
FROM s WHERE batch_id = 'batch_w' || n
