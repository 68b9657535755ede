SELECT userId, movieId, rating, "timestamp",
       CASE WHEN row_number() OVER (ORDER BY "timestamp" NULLS FIRST, userId NULLS FIRST, movieId NULLS FIRST, rating NULLS FIRST)
                 <= floor(CAST(0.7 AS DOUBLE) * count(*) OVER ()) THEN 'train' ELSE 'test' END AS data_split
FROM raw_ratings WHERE "timestamp" IS NOT NULL
