WITH e AS (SELECT batch_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n_scored, CAST(count(*) - count(*) FILTER (WHERE ok) AS BIGINT) AS n_missing,
       avg(CASE WHEN ok THEN abs(predicted_rating - rating) END) AS mae,
       sqrt(avg(CASE WHEN ok THEN (predicted_rating - rating) * (predicted_rating - rating) END)) AS rmse
FROM (SELECT *, predicted_rating IS NOT NULL AND NOT isnan(predicted_rating) AND rating IS NOT NULL AND NOT isnan(rating) AS ok
      FROM ratings_buffer) GROUP BY batch_id)
SELECT batch_id, mae, rmse, (mae / 0.79 - 1) * 100 AS mae_change_pct, (rmse / 1.02 - 1) * 100 AS rmse_change_pct,
       coalesce(mae > CAST(0.79 AS DOUBLE) * (1 + CAST(0.10 AS DOUBLE)), false) AS mae_degraded,
       coalesce(rmse > CAST(1.02 AS DOUBLE) * (1 + CAST(0.10 AS DOUBLE)), false) AS rmse_degraded,
       coalesce(mae > CAST(0.79 AS DOUBLE) * (1 + CAST(0.10 AS DOUBLE)), false) OR coalesce(rmse > CAST(1.02 AS DOUBLE) * (1 + CAST(0.10 AS DOUBLE)), false) AS degraded
FROM e ORDER BY batch_id NULLS FIRST
