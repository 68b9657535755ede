WITH a AS (
  SELECT count(*) AS n_ratings, count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies,
         count(DISTINCT CASE WHEN userId IS NOT NULL AND movieId IS NOT NULL THEN (userId, movieId) END) AS n_pairs,
         avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS mean_rating,
         min(CASE WHEN "timestamp" >= 0 AND "timestamp" < 4102444800 THEN "timestamp" END) AS f,
         max(CASE WHEN "timestamp" >= 0 AND "timestamp" < 4102444800 THEN "timestamp" END) AS l
  FROM raw_ratings)
SELECT CAST(n_ratings AS BIGINT) AS n_ratings, CAST(n_users AS BIGINT) AS n_users, CAST(n_movies AS BIGINT) AS n_movies,
       CAST(n_pairs AS BIGINT) AS n_pairs,
       CASE WHEN n_users * n_movies > 0 THEN 1 - n_pairs / (CAST(n_users AS DOUBLE) * n_movies) END AS sparsity,
       mean_rating, make_timestamp(CAST(f AS BIGINT) * 1000000) AS first_rated, make_timestamp(CAST(l AS BIGINT) * 1000000) AS last_rated
FROM a
