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
                                         FROM range(1, 101) t(j)))) END AS p FROM lam), m AS (
  SELECT avg(CASE WHEN data_split = 'train' THEN CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END END) AS bm, stddev_samp(CASE WHEN data_split = 'train' THEN CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END END) AS bs
  FROM ratings),
c AS (SELECT avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS cm, stddev_samp(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS cs FROM ratings_buffer),
rows AS (SELECT (SELECT count(*) FROM ratings WHERE data_split = 'train') AS rb, (SELECT count(*) FROM ratings_buffer) AS rc),
x AS (
  SELECT rb, rc, rc >= 10000 AS tested, pv.d, pv.p, bm, cm, bs, cs,
         CASE WHEN bm IS NOT NULL AND bm <> 0 AND cm IS NOT NULL THEN abs(cm - bm) / bm END AS mch,
         CASE WHEN bs IS NOT NULL AND bs <> 0 AND cs IS NOT NULL THEN abs(cs - bs) / bs END AS sch
  FROM rows, pv, m, c),
y AS (SELECT *, tested AND coalesce(d > 0.05, false) AS kd, tested AND coalesce(mch > 0.10, false) AS md,
             tested AND coalesce(sch > 0.15, false) AS sd FROM x),
base AS (SELECT coalesce(max(id), 0) AS b FROM drift_alerts)
SELECT CAST(b + k AS BIGINT) AS id, TIMESTAMP '2024-07-25 00:00:00' AS alert_date, feature_name, drift_score, threshold, alert_triggered, notes
FROM (
  SELECT 1 AS k, 'rating_distribution_ks' AS feature_name, d AS drift_score, 0.05 AS threshold, kd AS alert_triggered,
         'KS test p-value: ' || printf('%.4f', p) AS notes FROM y WHERE tested
  UNION ALL
  SELECT 2, 'rating_mean', mch, 0.10, md, printf('Baseline: %.3f, New: %.3f', bm, cm) FROM y WHERE tested
  UNION ALL
  SELECT 3, 'rating_std', sch, 0.15, sd, printf('Baseline: %.3f, New: %.3f', bs, cs) FROM y WHERE tested
) r, base ORDER BY k
