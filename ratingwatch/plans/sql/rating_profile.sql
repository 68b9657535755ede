WITH sides AS (
  SELECT 'baseline' AS source, rating FROM ratings WHERE data_split = 'train'
  UNION ALL SELECT 'current', rating FROM ratings_buffer),
labels AS (SELECT * FROM (VALUES ('baseline'), ('current')) t(source))
SELECT l.source, CAST(count(s.source) AS BIGINT) AS n_rows,
       CAST(count(CASE WHEN s.rating IS NOT NULL AND NOT isnan(s.rating) THEN s.rating END) AS BIGINT) AS n_valid,
       avg(CASE WHEN s.rating IS NOT NULL AND NOT isnan(s.rating) THEN s.rating END) AS mean,
       stddev_samp(CASE WHEN s.rating IS NOT NULL AND NOT isnan(s.rating) THEN s.rating END) AS std,
       min(CASE WHEN s.rating IS NOT NULL AND NOT isnan(s.rating) THEN s.rating END) AS min,
       max(CASE WHEN s.rating IS NOT NULL AND NOT isnan(s.rating) THEN s.rating END) AS max,
       quantile_cont(CASE WHEN s.rating IS NOT NULL AND NOT isnan(s.rating) THEN s.rating END, 0.5) AS median
FROM labels l LEFT JOIN sides s USING (source)
GROUP BY l.source ORDER BY l.source
