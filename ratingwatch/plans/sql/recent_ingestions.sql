SELECT batch_id, ingestion_date, record_count, status FROM ingestion_metadata
WHERE ingestion_date > TIMESTAMP '2024-06-05 00:00:00' - INTERVAL 7 DAY AND ingestion_date <= TIMESTAMP '2024-06-05 00:00:00'
ORDER BY ingestion_date DESC, id DESC
