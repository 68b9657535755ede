WITH rows AS (
    SELECT row_number() OVER () AS k, * FROM (
        SELECT userId, movieId, timestamp, rating FROM ratings WHERE data_split = 'train'
        UNION ALL SELECT userId, movieId, timestamp, rating FROM ratings_buffer)
    WHERE rating BETWEEN 0.5 AND 5),
genres AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM raw_movies WHERE genres IS NOT NULL),
tagged AS (SELECT k, userId, timestamp, rating, genre FROM rows JOIN genres USING (movieId)),
shared AS (
    SELECT r.k, avg(e.rating) AS genre_mean
    FROM tagged r JOIN tagged e ON e.userId = r.userId AND e.genre = r.genre AND e.timestamp < r.timestamp GROUP BY r.k)
SELECT userId, movieId, timestamp, rating, count(*) OVER u AS user_count, avg(rating) OVER u AS user_mean,
       count(*) OVER m AS movie_count, avg(rating) OVER m AS movie_mean, genre_mean, timestamp - max(timestamp) OVER u AS seconds_since_last
FROM rows LEFT JOIN shared USING (k)
WINDOW u AS (PARTITION BY userId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movieId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
