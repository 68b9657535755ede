SELECT userId, movieId, "timestamp", max(rating) AS rating, make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS rated_at
FROM raw_ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND (rating IS NOT NULL AND NOT isnan(rating)) AND rating BETWEEN 0.5 AND 5.0
  AND "timestamp" IS NOT NULL AND "timestamp" >= 0 AND "timestamp" < 4102444800 GROUP BY userId, movieId, "timestamp"
