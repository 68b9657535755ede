SELECT * FROM (
SELECT 'raw_ratings' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM raw_ratings
UNION ALL SELECT 'raw_movies' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM raw_movies
UNION ALL SELECT 'ratings' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM ratings
UNION ALL SELECT 'ratings_buffer' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM ratings_buffer
UNION ALL SELECT 'incoming_ratings' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM incoming_ratings
UNION ALL SELECT 'score_replies' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM score_replies
UNION ALL SELECT 'ingestion_metadata' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM ingestion_metadata
UNION ALL SELECT 'drift_alerts' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM drift_alerts
UNION ALL SELECT 'retraining_decisions' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM retraining_decisions
UNION ALL SELECT 'model_metrics' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM model_metrics
) ORDER BY n_rows DESC, table_name
