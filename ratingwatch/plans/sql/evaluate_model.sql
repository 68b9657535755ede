WITH s AS (SELECT userId, movieId, rating, predicted_rating FROM ratings_buffer
           WHERE predicted_rating IS NOT NULL AND NOT isnan(predicted_rating) AND (rating IS NOT NULL AND NOT isnan(rating))),
err AS (SELECT avg(abs(predicted_rating - rating)) AS mae,
               sqrt(avg((predicted_rating - rating) * (predicted_rating - rating))) AS rmse FROM s),
top AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY predicted_rating DESC, movieId, rating) AS rk FROM s),
pu AS (SELECT userId, count(*) FILTER (WHERE rk <= 10 AND rating >= 4.0) / 10.0 AS p FROM top GROUP BY userId)
SELECT CAST((SELECT coalesce(max(id), 0) + 1 FROM model_metrics) AS BIGINT) AS id, 'candidate' AS model_version,
       TIMESTAMP '2024-07-25 00:00:00' AS training_date, rmse, mae, (SELECT avg(p) FROM pu) AS precision_at_10,
       CAST((SELECT count(*) FROM ratings WHERE data_split = 'train') + (SELECT count(*) FROM ratings_buffer) AS BIGINT) AS data_size,
       CAST(NULL AS VARCHAR) AS notes
FROM err
