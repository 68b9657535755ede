WITH s AS (SELECT * FROM raw_ratings WHERE "timestamp" IS NOT NULL
           ORDER BY "timestamp" DESC NULLS LAST, userId DESC NULLS LAST, movieId DESC NULLS LAST, rating DESC NULLS LAST
           LIMIT 1000000)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM raw_ratings) AS n_full, CAST(count(*) AS BIGINT) AS n_sample,
       (SELECT avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) FROM raw_ratings) AS full_mean, avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS sample_mean,
       min("timestamp") AS sample_first, max("timestamp") AS sample_last
FROM s
