SELECT min(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS min, max(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS max, avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS mean,
       coalesce(min(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) >= 0.5 AND max(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) <= 5.0, true) AS in_range
FROM ratings_buffer
