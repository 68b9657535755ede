WITH sides AS (
    SELECT userId, movieId, rating, true AS base FROM ratings WHERE data_split = 'train'
    UNION ALL SELECT userId, movieId, rating, false FROM ratings_buffer),
valid AS (SELECT * FROM sides WHERE rating IS NOT NULL AND NOT isnan(rating)),
whole AS (SELECT count(*) FILTER (base) AS nb, count(*) FILTER (NOT base) AS nc, avg(rating) FILTER (base) AS mean FROM valid),
ids AS (
    SELECT 'movie' AS dimension, movieId AS id, rating, base FROM valid
    UNION ALL SELECT 'user', userId, rating, base FROM valid),
each AS (
    SELECT dimension, id, count(*) FILTER (base) AS n_baseline, count(*) FILTER (NOT base) AS n_current,
           avg(rating) FILTER (base) AS a, avg(rating) FILTER (NOT base) AS b
    FROM ids GROUP BY ALL)
SELECT dimension, id, n_baseline, n_current, a AS baseline_mean, b AS current_mean,
       coalesce((n_baseline / nb + n_current / nc) / 2 * (b - a), 0) AS rating_effect,
       (n_current / nc - n_baseline / nb) * (coalesce((a + b) / 2, a, b) - mean) AS mix_effect
FROM each, whole WHERE nb > 0 AND nc > 0
