SELECT rating, CAST(count(*) AS BIGINT) AS count, count(*) / sum(count(*)) OVER () AS fraction
FROM ratings_buffer WHERE (rating IS NOT NULL AND NOT isnan(rating)) GROUP BY rating ORDER BY rating
