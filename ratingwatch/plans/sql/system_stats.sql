WITH t AS (SELECT count(*) FILTER (WHERE data_split = 'train') AS train_rows FROM ratings),
b AS (SELECT count(*) AS buffer_rows, count(DISTINCT batch_id) AS n_batches, max(ingested_at) AS latest_ingestion
      FROM ratings_buffer),
best AS (SELECT batch_id, ingested_at FROM ratings_buffer
         WHERE batch_id IS NOT NULL AND ingested_at IS NOT NULL
         ORDER BY ingested_at DESC, coalesce(CASE WHEN regexp_full_match(batch_id, 'batch_w[0-9]+') THEN TRY_CAST(substr(batch_id, 8) AS INTEGER) END, -1) DESC, batch_id DESC LIMIT 1)
SELECT CAST(train_rows AS BIGINT) AS train_rows, CAST(buffer_rows AS BIGINT) AS buffer_rows,
       CAST(train_rows + buffer_rows AS BIGINT) AS total_rows, CAST(n_batches AS BIGINT) AS n_batches,
       coalesce((SELECT batch_id FROM best WHERE best.ingested_at = b.latest_ingestion), 'N/A') AS latest_batch,
       latest_ingestion
FROM t, b
