WITH x AS (SELECT batch_id, ingestion_date, record_count, id,
                  epoch_us(ingestion_date) - epoch_us(lag(ingestion_date) OVER (ORDER BY ingestion_date, id)) AS us
           FROM ingestion_metadata)
SELECT batch_id, ingestion_date, record_count, us / 1e6 AS elapsed_seconds,
       CASE WHEN us <> 0 THEN record_count / (us / 1e6) END AS records_per_second
FROM x ORDER BY ingestion_date, id
