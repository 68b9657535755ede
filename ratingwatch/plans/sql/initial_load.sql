WITH kept AS (SELECT userId, movieId, rating, "timestamp" FROM raw_ratings WHERE "timestamp" IS NOT NULL
              ORDER BY "timestamp" DESC NULLS LAST, userId DESC NULLS LAST, movieId DESC NULLS LAST, rating DESC NULLS LAST
              LIMIT 1000000)
SELECT userId, movieId, rating, "timestamp",
       CASE WHEN row_number() OVER (ORDER BY "timestamp" NULLS FIRST, userId NULLS FIRST, movieId NULLS FIRST, rating NULLS FIRST)
                 <= floor(CAST(0.7 AS DOUBLE) * count(*) OVER ()) THEN 'train' ELSE 'test' END AS data_split,
       TIMESTAMP '2024-06-05 00:00:00' AS loaded_at
FROM kept
