SELECT CAST(date_trunc('month', make_timestamp(CAST("timestamp" AS BIGINT) * 1000000)) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_ratings,
       avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS mean_rating
FROM raw_ratings WHERE "timestamp" >= 0 AND "timestamp" < 4102444800
GROUP BY 1 ORDER BY 1
