SELECT batch_id, CASE WHEN regexp_full_match(batch_id, 'batch_w[0-9]+') THEN TRY_CAST(substr(batch_id, 8) AS INTEGER) END AS batch_no, CAST(count(*) AS BIGINT) AS n_rows, avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS mean,
       stddev_samp(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS std, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       min(ingested_at) AS first_ingested_at
FROM ratings_buffer GROUP BY batch_id ORDER BY batch_no NULLS LAST, batch_id
