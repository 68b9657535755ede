SELECT CAST(row_number() OVER (ORDER BY ingestion_date DESC, id DESC) AS INTEGER) AS position, batch_id, record_count,
       status, ingestion_date
FROM ingestion_metadata ORDER BY position
