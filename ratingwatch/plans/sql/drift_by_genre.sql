WITH mg AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM raw_movies WHERE genres IS NOT NULL),
g AS (SELECT DISTINCT genre FROM mg),
sides AS (
  SELECT mg.genre, 0 AS side, r.rating AS v FROM ratings r JOIN mg ON r.movieId = mg.movieId WHERE r.data_split = 'train'
  UNION ALL SELECT mg.genre, 1, b.rating FROM ratings_buffer b JOIN mg ON b.movieId = mg.movieId),
valid AS (SELECT * FROM sides WHERE v IS NOT NULL AND NOT isnan(v)),
n AS (SELECT g.genre, count(s.side) FILTER (WHERE s.side = 0) AS rb, count(s.side) FILTER (WHERE s.side = 1) AS rc
      FROM g LEFT JOIN sides s ON g.genre = s.genre GROUP BY g.genre),
mom AS (SELECT genre, count(*) FILTER (WHERE side = 0) AS nb, count(*) FILTER (WHERE side = 1) AS nc,
               avg(v) FILTER (WHERE side = 0) AS bm, avg(v) FILTER (WHERE side = 1) AS cm,
               stddev_samp(v) FILTER (WHERE side = 0) AS bs, stddev_samp(v) FILTER (WHERE side = 1) AS cs
        FROM valid GROUP BY genre),
vals AS (SELECT DISTINCT genre, v FROM valid),
cdf AS (SELECT vals.genre, vals.v,
               (SELECT count(*) FROM valid s WHERE s.genre = vals.genre AND s.side = 0 AND s.v <= vals.v) AS cb,
               (SELECT count(*) FROM valid s WHERE s.genre = vals.genre AND s.side = 1 AND s.v <= vals.v) AS cc
        FROM vals),
ks AS (SELECT cdf.genre, CASE WHEN any_value(mom.nb) > 0 AND any_value(mom.nc) > 0
                              THEN max(abs(cb / mom.nb - cc / mom.nc)) END AS d
       FROM cdf JOIN mom ON cdf.genre = mom.genre GROUP BY cdf.genre),
x AS (SELECT n.genre, n.rb, n.rc, n.rc >= 1000 AS tested, ks.d,
             CASE WHEN bm IS NOT NULL AND bm <> 0 AND cm IS NOT NULL THEN abs(cm - bm) / bm END AS mch,
             CASE WHEN bs IS NOT NULL AND bs <> 0 AND cs IS NOT NULL THEN abs(cs - bs) / bs END AS sch
      FROM n LEFT JOIN mom ON n.genre = mom.genre LEFT JOIN ks ON n.genre = ks.genre)
SELECT genre, CAST(rb AS BIGINT) AS n_baseline, CAST(rc AS BIGINT) AS n_current,
       CASE WHEN tested THEN 'tested' ELSE 'insufficient_data' END AS status,
       CASE WHEN tested THEN d END AS ks_statistic, CASE WHEN tested THEN mch END AS mean_change,
       CASE WHEN tested THEN sch END AS std_change,
       tested AND (coalesce(d > 0.05, false) OR coalesce(mch > 0.10, false) OR coalesce(sch > 0.15, false)) AS drift_detected
FROM x ORDER BY genre
