WITH m AS (
  SELECT avg(CASE WHEN data_split = 'train' THEN CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END END) AS bm, stddev_samp(CASE WHEN data_split = 'train' THEN CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END END) AS bs
  FROM ratings),
c AS (SELECT avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS cm, stddev_samp(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS cs FROM ratings_buffer),
x AS (SELECT bs, cs, CASE WHEN bs IS NOT NULL AND bs <> 0 AND cs IS NOT NULL THEN abs(cs - bs) / bs END AS ch FROM m, c)
SELECT bs AS baseline_std, cs AS current_std, ch AS change, ch * 100 AS change_pct, coalesce(ch > 0.15, false) AS drift FROM x
