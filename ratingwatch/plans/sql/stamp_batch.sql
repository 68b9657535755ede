WITH f AS (SELECT * FROM incoming_ratings WHERE file_name = 'batch_w10.parquet'),
flag AS (SELECT count(batch_id) = 0 AS all_null FROM f)
SELECT userId, movieId, rating, "timestamp", CASE WHEN all_null THEN 'batch_w10' ELSE batch_id END AS batch_id,
       TIMESTAMP '2024-06-05 00:00:00' AS ingested_at
FROM f, flag
