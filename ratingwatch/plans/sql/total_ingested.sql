SELECT CAST(sum(record_count) AS BIGINT) AS total_ingested FROM ingestion_metadata WHERE status = 'completed'
