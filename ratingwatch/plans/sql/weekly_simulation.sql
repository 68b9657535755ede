WITH placed AS (
    SELECT rating, row_number() OVER (ORDER BY timestamp NULLS FIRST, userId NULLS FIRST, movieId NULLS FIRST, rating NULLS FIRST) - 1 AS place,
           count(*) OVER () // 5 AS size
    FROM ratings WHERE data_split = 'test'),
cut AS (SELECT rating, place // size + 1 AS slice FROM placed WHERE size > 0 AND place < 5 * size),
weeks AS (SELECT slice AS week, count(*) AS n_rows FROM cut GROUP BY slice),
points AS (
    SELECT week, rating, false AS base FROM cut JOIN weeks ON slice <= week
    UNION ALL SELECT week, rating, true FROM ratings, weeks WHERE data_split = 'train'),
valid AS (SELECT * FROM points WHERE rating IS NOT NULL AND NOT isnan(rating)),
counts AS (SELECT week, rating, count(*) FILTER (base) AS nb, count(*) FILTER (NOT base) AS nc FROM valid GROUP BY ALL),
steps AS (
    SELECT week, sum(nb) OVER w / nullif(sum(nb) OVER p, 0) AS fb, sum(nc) OVER w / nullif(sum(nc) OVER p, 0) AS fc
    FROM counts WINDOW w AS (PARTITION BY week ORDER BY rating), p AS (PARTITION BY week)),
ks AS (SELECT week, max(abs(fb - fc)) AS ks FROM steps GROUP BY week),
moments AS (
    SELECT week, avg(rating) FILTER (base) AS mb, avg(rating) FILTER (NOT base) AS mc, stddev_samp(rating) FILTER (base) AS sb,
           stddev_samp(rating) FILTER (NOT base) AS sc
    FROM valid GROUP BY week),
checked AS (
    SELECT w.week, n_rows, sum(n_rows) OVER (ORDER BY w.week)::BIGINT AS buffer_rows, ks, abs(mc - mb) / mb AS mean_change, abs(sc - sb) / sb AS std_change
    FROM weeks w LEFT JOIN ks USING (week) LEFT JOIN moments USING (week)),
judged AS (
    SELECT *, buffer_rows >= 10000 AS tested,
           buffer_rows >= 10000 AND (coalesce(ks > 0.05, false) OR coalesce(mean_change > 0.1, false) OR coalesce(std_change > 0.15, false)) AS drift
    FROM checked)
SELECT 'batch_w' || week AS batch_id, n_rows, buffer_rows, CASE WHEN tested THEN 'tested' ELSE 'insufficient_data' END AS status,
       CASE WHEN tested THEN ks END AS ks_statistic, CASE WHEN tested THEN mean_change END AS mean_change,
       CASE WHEN tested THEN std_change END AS std_change, drift AS drift_detected, drift AND buffer_rows >= 50000 AS retrain
FROM judged
