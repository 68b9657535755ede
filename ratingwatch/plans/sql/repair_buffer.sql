SELECT userId, movieId, timestamp, rating, batch_id, ingested_at, predicted_rating
FROM ratings_buffer
WHERE batch_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
QUALIFY row_number() OVER (
    PARTITION BY userId, movieId, timestamp
    ORDER BY ingested_at NULLS LAST, rating DESC, batch_id,
             CASE WHEN predicted_rating IS NULL THEN 2 WHEN isnan(predicted_rating) THEN 1 ELSE 0 END, predicted_rating DESC) = 1
