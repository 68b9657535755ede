WITH p AS (SELECT movieId, count(*) AS n, avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS a FROM ratings WHERE data_split = 'train' GROUP BY movieId)
SELECT CAST(row_number() OVER (ORDER BY n DESC, p.movieId) AS INTEGER) AS rank, p.movieId, m.title, m.genres,
       CAST(n AS BIGINT) AS num_ratings, round(a, 2) AS avg_rating
FROM p JOIN raw_movies m ON p.movieId = m.movieId ORDER BY n DESC, p.movieId LIMIT 10
