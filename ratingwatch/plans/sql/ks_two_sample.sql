WITH sides AS (
  SELECT 0 AS side, rating AS v FROM ratings WHERE data_split = 'train' AND (rating IS NOT NULL AND NOT isnan(rating))
  UNION ALL SELECT 1, rating FROM ratings_buffer WHERE (rating IS NOT NULL AND NOT isnan(rating))),
n AS (SELECT count(*) FILTER (WHERE side = 0) AS nb, count(*) FILTER (WHERE side = 1) AS nc FROM sides),
vals AS (SELECT DISTINCT v FROM sides),
cdf AS (SELECT vals.v,
          (SELECT count(*) FROM sides s WHERE s.side = 0 AND s.v <= vals.v) AS cb,
          (SELECT count(*) FROM sides s WHERE s.side = 1 AND s.v <= vals.v) AS cc FROM vals),
ks AS (SELECT CASE WHEN nb > 0 AND nc > 0 THEN max(abs(cb / nb - cc / nc)) END AS d, any_value(nb) AS nb, any_value(nc) AS nc
       FROM cdf, n GROUP BY nb, nc),
lam AS (SELECT d, nb, nc, d * sqrt(CAST(nb AS DOUBLE) * nc / (nb + nc)) AS l FROM ks),
pv AS (SELECT d, nb, nc, CASE WHEN d IS NULL THEN NULL WHEN l < 0.2 THEN 1.0 ELSE
          least(1.0, greatest(0.0, 2 * (SELECT sum(CASE WHEN j % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * j * j * l * l))
                                         FROM range(1, 101) t(j)))) END AS p FROM lam)
SELECT CAST(nb AS BIGINT) AS n_baseline, CAST(nc AS BIGINT) AS n_current, d AS ks_statistic, p AS p_value,
       coalesce(d > 0.05, false) AS drift FROM pv
