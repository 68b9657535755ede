WITH t AS (SELECT userId, movieId, rating, "timestamp",
                  row_number() OVER (ORDER BY "timestamp" NULLS FIRST, userId NULLS FIRST, movieId NULLS FIRST, rating NULLS FIRST) - 1 AS p,
                  floor(count(*) OVER () / 5) AS size
           FROM ratings WHERE data_split = 'test')
SELECT userId, movieId, rating, "timestamp", 'batch_w' || CAST(floor(p / size) + 1 AS BIGINT) AS batch_id,
       CAST(NULL AS TIMESTAMP) AS ingested_at
FROM t WHERE size > 0 AND p < 5 * size
