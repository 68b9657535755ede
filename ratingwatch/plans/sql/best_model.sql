SELECT * FROM model_metrics WHERE rmse IS NOT NULL AND NOT isnan(rmse) ORDER BY rmse, id LIMIT 1
