SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT batch_id) AS BIGINT) AS n_batches FROM ratings_buffer
