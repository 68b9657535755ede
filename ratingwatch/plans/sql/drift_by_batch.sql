WITH b AS (SELECT DISTINCT CASE WHEN regexp_full_match(batch_id, 'batch_w[0-9]+') THEN TRY_CAST(substr(batch_id, 8) AS INTEGER) END AS t FROM ratings_buffer WHERE CASE WHEN regexp_full_match(batch_id, 'batch_w[0-9]+') THEN TRY_CAST(substr(batch_id, 8) AS INTEGER) END IS NOT NULL),
cur AS (SELECT b.t, r.rating AS v FROM b JOIN ratings_buffer r ON CASE WHEN regexp_full_match(r.batch_id, 'batch_w[0-9]+') THEN TRY_CAST(substr(r.batch_id, 8) AS INTEGER) END <= b.t),
base AS (SELECT rating AS v FROM ratings WHERE data_split = 'train'),
bv AS (SELECT v FROM base WHERE v IS NOT NULL AND NOT isnan(v)),
bm AS (SELECT count(*) AS rb, count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS nb,
              avg(CASE WHEN v IS NOT NULL AND NOT isnan(v) THEN v END) AS m, stddev_samp(CASE WHEN v IS NOT NULL AND NOT isnan(v) THEN v END) AS s FROM base),
cm AS (SELECT t, count(*) AS rc, count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS nc,
              avg(CASE WHEN v IS NOT NULL AND NOT isnan(v) THEN v END) AS m, stddev_samp(CASE WHEN v IS NOT NULL AND NOT isnan(v) THEN v END) AS s
       FROM cur GROUP BY t),
cv AS (SELECT t, v FROM cur WHERE v IS NOT NULL AND NOT isnan(v)),
vals AS (SELECT DISTINCT b.t, x.v FROM b, (SELECT v FROM bv UNION SELECT v FROM cv) x),
cdf AS (SELECT vals.t, vals.v,
               (SELECT count(*) FROM bv WHERE bv.v <= vals.v) AS cb,
               (SELECT count(*) FROM cv WHERE cv.t = vals.t AND cv.v <= vals.v) AS cc FROM vals),
ks AS (SELECT cdf.t, max(abs(cb / bm.nb - cc / cm.nc)) AS d FROM cdf, bm, cm WHERE cm.t = cdf.t AND bm.nb > 0 AND cm.nc > 0 GROUP BY cdf.t),
x AS (SELECT cm.t, cm.rc, cm.rc >= 10000 AS tested, ks.d,
             CASE WHEN bm.m IS NOT NULL AND bm.m <> 0 AND cm.m IS NOT NULL THEN abs(cm.m - bm.m) / bm.m END AS mch,
             CASE WHEN bm.s IS NOT NULL AND bm.s <> 0 AND cm.s IS NOT NULL THEN abs(cm.s - bm.s) / bm.s END AS sch
      FROM cm CROSS JOIN bm LEFT JOIN ks ON cm.t = ks.t)
SELECT 'batch_w' || t AS batch_id, CAST(rc AS BIGINT) AS n_current,
       CASE WHEN tested THEN 'tested' ELSE 'insufficient_data' END AS status,
       CASE WHEN tested THEN d END AS ks_statistic, CASE WHEN tested THEN mch END AS mean_change,
       CASE WHEN tested THEN sch END AS std_change,
       tested AND (coalesce(d > 0.05, false) OR coalesce(mch > 0.10, false) OR coalesce(sch > 0.15, false)) AS drift_detected
FROM x ORDER BY t
