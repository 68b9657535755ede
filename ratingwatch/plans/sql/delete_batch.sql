SELECT 'batch_w3' AS batch_id,
       CAST((SELECT count(*) FROM ratings_buffer WHERE batch_id = 'batch_w3') AS BIGINT) AS buffer_rows_removed,
       CAST((SELECT count(*) FROM ingestion_metadata WHERE batch_id = 'batch_w3') AS BIGINT) AS log_rows_removed
