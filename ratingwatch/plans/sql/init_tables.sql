SELECT 'ratings_buffer' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 7 AS n_columns FROM ratings_buffer
UNION ALL SELECT 'ingestion_metadata', count(*), 6 FROM ingestion_metadata
UNION ALL SELECT 'model_metrics', count(*), 8 FROM model_metrics
UNION ALL SELECT 'drift_alerts', count(*), 7 FROM drift_alerts
UNION ALL SELECT 'retraining_decisions', count(*), 7 FROM retraining_decisions
