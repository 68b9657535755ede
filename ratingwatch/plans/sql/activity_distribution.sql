WITH u AS (SELECT count(*) AS k FROM raw_ratings WHERE userId IS NOT NULL GROUP BY userId),
m AS (SELECT count(*) AS k FROM raw_ratings WHERE movieId IS NOT NULL GROUP BY movieId)
SELECT 'movie' AS entity, CAST(k AS BIGINT) AS ratings_per_key, CAST(count(*) AS BIGINT) AS n_keys FROM m GROUP BY k
UNION ALL
SELECT 'user', CAST(k AS BIGINT), CAST(count(*) AS BIGINT) FROM u GROUP BY k
ORDER BY 1, 2
