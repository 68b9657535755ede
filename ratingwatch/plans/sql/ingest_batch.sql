WITH f AS (SELECT * FROM incoming_ratings WHERE file_name = 'batch_w4.parquet'),
flag AS (SELECT count(batch_id) = 0 AS all_null FROM f),
s AS (SELECT userId, movieId, rating, "timestamp", CASE WHEN all_null THEN 'batch_w4' ELSE batch_id END AS batch_id,
             TIMESTAMP '2024-06-05 00:00:00' AS ingested_at FROM f, flag)
SELECT userId, movieId, rating, "timestamp", batch_id, ingested_at, CAST(NULL AS DOUBLE) AS predicted_rating
FROM s WHERE batch_id = 'batch_w4'
