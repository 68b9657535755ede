SELECT batch_id, ingested_at FROM ratings_buffer
WHERE batch_id IS NOT NULL AND ingested_at IS NOT NULL
ORDER BY ingested_at DESC, coalesce(CASE WHEN regexp_full_match(batch_id, 'batch_w[0-9]+') THEN TRY_CAST(substr(batch_id, 8) AS INTEGER) END, -1) DESC, batch_id DESC LIMIT 1
