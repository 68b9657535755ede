SELECT r.userId, r.movieId, p.p AS predicted_rating, r.rating AS actual_rating
FROM ratings_buffer r LEFT JOIN (SELECT user_id, movie_id, max(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS p
           FROM score_replies WHERE batch_id = 'batch_w6' GROUP BY user_id, movie_id) p ON r.userId = p.user_id AND r.movieId = p.movie_id
WHERE r.batch_id = 'batch_w6'
