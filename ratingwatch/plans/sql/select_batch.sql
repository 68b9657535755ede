SELECT * FROM ratings_buffer WHERE batch_id = 'batch_w3'
ORDER BY "timestamp" NULLS FIRST, userId NULLS FIRST, movieId NULLS FIRST, rating NULLS FIRST
