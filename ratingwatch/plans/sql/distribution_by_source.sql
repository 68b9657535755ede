SELECT 'Baseline' AS source, rating, CAST(count(*) AS BIGINT) AS count FROM ratings WHERE data_split = 'train' AND (rating IS NOT NULL AND NOT isnan(rating)) GROUP BY rating
UNION ALL
SELECT 'Buffer', rating, CAST(count(*) AS BIGINT) FROM ratings_buffer WHERE (rating IS NOT NULL AND NOT isnan(rating)) GROUP BY rating
ORDER BY 1, 2
