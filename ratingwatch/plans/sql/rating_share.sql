SELECT rating, CAST(count(*) AS BIGINT) AS count, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percent
FROM ratings WHERE data_split = 'train' AND (rating IS NOT NULL AND NOT isnan(rating)) GROUP BY rating ORDER BY rating
