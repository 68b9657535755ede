WITH u AS (SELECT userId AS key, count(*) AS n FROM raw_ratings WHERE userId IS NOT NULL GROUP BY userId),
m AS (SELECT movieId AS key, count(*) AS n FROM raw_ratings WHERE movieId IS NOT NULL GROUP BY movieId)
SELECT * FROM (SELECT 'user' AS entity, key, CAST(n AS BIGINT) AS n_ratings FROM u ORDER BY n DESC, key LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'movie', key, CAST(n AS BIGINT) FROM m ORDER BY n DESC, key LIMIT 1)
