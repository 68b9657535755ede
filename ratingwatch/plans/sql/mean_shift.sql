WITH m AS (
  SELECT avg(CASE WHEN data_split = 'train' THEN CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END END) AS bm, stddev_samp(CASE WHEN data_split = 'train' THEN CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END END) AS bs
  FROM ratings),
c AS (SELECT avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS cm, stddev_samp(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS cs FROM ratings_buffer),
x AS (SELECT bm, cm, CASE WHEN bm IS NOT NULL AND bm <> 0 AND cm IS NOT NULL THEN abs(cm - bm) / bm END AS ch FROM m, c)
SELECT bm AS baseline_mean, cm AS current_mean, ch AS change, ch * 100 AS change_pct, coalesce(ch > 0.10, false) AS drift FROM x
