SELECT userId, movieId, rating, "timestamp", 'train' AS source FROM ratings WHERE data_split = 'train'
UNION ALL
SELECT userId, movieId, rating, "timestamp", 'buffer' FROM ratings_buffer
