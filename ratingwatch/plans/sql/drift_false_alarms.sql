WITH placed AS (
    SELECT rating, row_number() OVER (ORDER BY timestamp NULLS FIRST, userId NULLS FIRST, movieId NULLS FIRST, rating NULLS FIRST) - 1 AS place,
           count(*) OVER () AS m
    FROM ratings WHERE data_split = 'train'),
cut AS (SELECT rating, least(place // 10000, m // 10000 - 1) AS slice FROM placed WHERE m >= 10000),
valid AS (SELECT * FROM cut WHERE rating IS NOT NULL AND NOT isnan(rating)),
base AS (SELECT count(*) AS n, avg(rating) AS mean, stddev_samp(rating) AS sd FROM valid),
own AS (SELECT slice, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) AS sd FROM valid GROUP BY slice),
grid AS (SELECT v, (SELECT count(*) FROM valid WHERE rating <= v) AS up FROM (SELECT DISTINCT rating AS v FROM valid)),
gaps AS (
    SELECT s.slice, v, abs(count(*) FILTER (rating <= v) / max(o.n) - max(up) / max(base.n)) AS gap
    FROM valid s JOIN own o USING (slice), grid, base GROUP BY s.slice, v),
scores AS (
    SELECT slice, (SELECT max(gap) FROM gaps g WHERE g.slice = c.slice) AS ks, abs(o.mean - base.mean) / base.mean AS mean, abs(o.sd - base.sd) / base.sd AS sd
    FROM (SELECT DISTINCT slice FROM cut) c LEFT JOIN own o USING (slice), base),
each AS (
    SELECT unnest(['rating_distribution_ks', 'rating_mean', 'rating_std', 'any']) AS feature_name,
           unnest([ks, mean, sd, NULL]) AS score,
           unnest([ks > 0.05, mean > 0.1, sd > 0.15, coalesce(ks > 0.05, false) OR coalesce(mean > 0.1, false) OR coalesce(sd > 0.15, false)]) AS fired
    FROM scores),
totals AS (SELECT feature_name, count(*) AS n_slices, count(*) FILTER (fired) AS n_fired, max(score) AS max_score FROM each GROUP BY ALL)
SELECT f.feature_name, coalesce(n_slices, 0) AS n_slices, coalesce(n_fired, 0) AS n_fired, n_fired / n_slices AS false_alarm_rate, max_score,
       n_fired / n_slices < 0.05 AS within_target
FROM (SELECT unnest(['rating_distribution_ks', 'rating_mean', 'rating_std', 'any']) AS feature_name) f LEFT JOIN totals USING (feature_name)
