WITH t AS (SELECT movieId, avg(rating) AS m FROM ratings WHERE data_split = 'train' AND (rating IS NOT NULL AND NOT isnan(rating)) GROUP BY movieId),
g AS (SELECT avg(rating) AS gm FROM ratings WHERE data_split = 'train' AND (rating IS NOT NULL AND NOT isnan(rating))),
p AS (SELECT DISTINCT userId, movieId FROM ratings_buffer)
SELECT p.userId AS user_id, p.movieId AS movie_id, coalesce(t.m, g.gm) AS rating
FROM p LEFT JOIN t ON p.movieId = t.movieId, g
