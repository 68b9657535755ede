SELECT rule, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
  SELECT 'schema' AS rule, 0 AS v, 0 AS k
  UNION ALL SELECT 'userId_not_null', count(*) FILTER (WHERE userId IS NULL), 1 FROM ratings
  UNION ALL SELECT 'movieId_not_null', count(*) FILTER (WHERE movieId IS NULL), 2 FROM ratings
  UNION ALL SELECT 'rating_not_null', count(*) FILTER (WHERE rating IS NULL OR isnan(rating)), 3 FROM ratings
  UNION ALL SELECT 'timestamp_not_null', count(*) FILTER (WHERE "timestamp" IS NULL), 4 FROM ratings
  UNION ALL SELECT 'rating_range', count(*) FILTER (WHERE (rating IS NOT NULL AND NOT isnan(rating)) AND NOT rating BETWEEN 0.5 AND 5.0), 5 FROM ratings
  UNION ALL SELECT 'rating_step', count(*) FILTER (WHERE (rating IS NOT NULL AND NOT isnan(rating)) AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 <> floor(rating * 2)), 6 FROM ratings
  UNION ALL SELECT 'split_label', count(*) FILTER (WHERE data_split IS NULL OR data_split NOT IN ('train', 'test')), 7 FROM ratings
) ORDER BY k
