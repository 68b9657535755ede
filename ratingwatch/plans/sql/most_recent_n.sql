SELECT userId, movieId, rating, "timestamp" FROM raw_ratings WHERE "timestamp" IS NOT NULL
ORDER BY "timestamp" DESC NULLS LAST, userId DESC NULLS LAST, movieId DESC NULLS LAST, rating DESC NULLS LAST
LIMIT 1000000
