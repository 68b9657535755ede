WITH sides AS (
    SELECT userId, movieId, timestamp, true AS base FROM ratings WHERE data_split = 'train'
    UNION ALL SELECT userId, movieId, timestamp, false FROM ratings_buffer),
popular AS (SELECT movieId, count(*) AS n FROM ratings WHERE data_split = 'train' GROUP BY movieId),
days AS (
    SELECT base, count(*) AS n FROM sides GROUP BY base, userId, make_timestamp(timestamp * 1000000)::DATE),
points AS (
    SELECT 'hour' AS feature_name, hour(make_timestamp(timestamp * 1000000))::DOUBLE AS v, base FROM sides
    UNION ALL SELECT 'weekday', isodow(make_timestamp(timestamp * 1000000)), base FROM sides
    UNION ALL SELECT 'movie_year', nullif(regexp_extract(title, '\(([0-9]{4})\) *$', 1), '')::DOUBLE, base FROM sides JOIN raw_movies USING (movieId)
    UNION ALL SELECT 'movie_popularity', coalesce(n, 0), base FROM sides LEFT JOIN popular USING (movieId)
    UNION ALL SELECT 'ratings_per_day', n, base FROM days),
counts AS (
    SELECT feature_name, v, count(*) FILTER (base) AS nb, count(*) FILTER (NOT base) AS nc FROM points WHERE v IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT feature_name, v, nb, nc, sum(nb) OVER w AS ub, sum(nc) OVER w AS uc, sum(nb) OVER p AS tb, sum(nc) OVER p AS tc
    FROM counts WINDOW w AS (PARTITION BY feature_name ORDER BY v), p AS (PARTITION BY feature_name)),
found AS (
    SELECT feature_name, sum(nb)::BIGINT AS n_baseline, sum(nc)::BIGINT AS n_current, sum(nb * v) / nullif(sum(nb), 0) AS baseline_mean,
           sum(nc * v) / nullif(sum(nc), 0) AS current_mean,
           CASE WHEN (SELECT count(*) FROM ratings_buffer) >= 10000 THEN max(abs(ub / nullif(tb, 0) - uc / nullif(tc, 0))) END AS ks_statistic
    FROM steps GROUP BY feature_name)
SELECT f.feature_name, coalesce(n_baseline, 0) AS n_baseline, coalesce(n_current, 0) AS n_current, baseline_mean, current_mean, ks_statistic,
       coalesce(ks_statistic > 0.05, false) AS drift
FROM (SELECT unnest(['hour', 'weekday', 'movie_year', 'movie_popularity', 'ratings_per_day']) AS feature_name) f LEFT JOIN found USING (feature_name)
