SELECT data_split, CAST(count(*) AS BIGINT) AS n_rows, min(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS min, max(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS max,
       avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS mean, stddev_samp(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS std
FROM ratings GROUP BY data_split ORDER BY data_split NULLS FIRST
