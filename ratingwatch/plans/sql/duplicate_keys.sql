SELECT userId, movieId, "timestamp", CAST(count(*) AS BIGINT) AS n_rows FROM raw_ratings
GROUP BY userId, movieId, "timestamp" HAVING count(*) > 1 ORDER BY 1, 2, 3
