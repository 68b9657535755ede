SELECT id, model_version, training_date, rmse, lag(rmse) OVER (ORDER BY training_date, id) AS previous_rmse,
       rmse - lag(rmse) OVER (ORDER BY training_date, id) AS delta
FROM model_metrics ORDER BY training_date, id
