WITH p AS (SELECT batch_id, user_id, movie_id, max(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS p
           FROM score_replies WHERE batch_id IN ('batch_w6') GROUP BY batch_id, user_id, movie_id)
SELECT r.userId, r.movieId, r.rating, r."timestamp", r.batch_id, r.ingested_at,
       CASE WHEN r.batch_id = 'batch_w6' AND p.p IS NOT NULL THEN p.p ELSE r.predicted_rating END AS predicted_rating
FROM ratings_buffer r LEFT JOIN p ON r.batch_id = p.batch_id AND r.userId = p.user_id AND r.movieId = p.movie_id
