WITH b AS (SELECT rating, count(*) AS c FROM ratings WHERE data_split = 'train' AND (rating IS NOT NULL AND NOT isnan(rating)) GROUP BY rating),
u AS (SELECT rating, count(*) AS c FROM ratings_buffer WHERE (rating IS NOT NULL AND NOT isnan(rating)) GROUP BY rating)
SELECT b.rating, CAST(b.c AS BIGINT) AS baseline_count, CAST(coalesce(u.c, 0) AS BIGINT) AS buffer_count,
       CAST(b.c - coalesce(u.c, 0) AS BIGINT) AS difference
FROM b LEFT JOIN u ON b.rating = u.rating ORDER BY b.rating
