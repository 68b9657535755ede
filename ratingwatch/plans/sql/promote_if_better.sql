WITH c AS (SELECT id, rmse FROM model_metrics ORDER BY training_date DESC, id DESC LIMIT 1),
i AS (SELECT id, rmse FROM model_metrics WHERE id <> (SELECT id FROM c) AND rmse IS NOT NULL AND NOT isnan(rmse)
      ORDER BY rmse, id LIMIT 1)
SELECT c.id AS candidate_id, c.rmse AS candidate_rmse, i.id AS incumbent_id, i.rmse AS incumbent_rmse,
       coalesce(c.rmse IS NOT NULL AND NOT isnan(c.rmse) AND (i.id IS NULL OR c.rmse < i.rmse), false) AS promote
FROM c LEFT JOIN i ON true
