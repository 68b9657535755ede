SELECT 'batch_w7' AS batch_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT userId) AS BIGINT) AS n_users,
       CAST(count(DISTINCT movieId) AS BIGINT) AS n_movies, avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS mean_rating
FROM ratings_buffer WHERE batch_id = 'batch_w7'
