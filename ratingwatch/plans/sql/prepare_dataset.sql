WITH clean AS (
    SELECT userId, movieId, timestamp, max(rating) AS rating
    FROM raw_ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND timestamp >= 0 AND timestamp < 4102444800
    GROUP BY ALL),
placed AS (
    SELECT *, row_number() OVER (ORDER BY timestamp, userId, movieId) AS place, count(*) OVER () AS m FROM clean)
SELECT userId, movieId, timestamp, rating, make_timestamp(timestamp * 1000000) AS rated_at,
       CASE WHEN place <= floor(0.7::DOUBLE * m::DOUBLE) THEN 'train' ELSE 'test' END AS data_split
FROM placed
