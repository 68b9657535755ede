SELECT userId, movieId, rating, "timestamp", data_split, loaded_at FROM ratings
UNION ALL
SELECT userId, movieId, rating, "timestamp", 'train', TIMESTAMP '2024-07-25 00:00:00' FROM ratings_buffer
