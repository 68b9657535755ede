WITH likes AS (
    SELECT DISTINCT userId, movieId
    FROM (SELECT userId, movieId, rating FROM ratings WHERE data_split = 'train'
          UNION ALL SELECT userId, movieId, rating FROM ratings_buffer)
    WHERE rating BETWEEN 4 AND 5 AND movieId IN (SELECT movieId FROM raw_movies)),
fans AS (SELECT movieId, count(*) AS n FROM likes GROUP BY movieId),
pairs AS (
    SELECT a.movieId, b.movieId AS other, count(*) AS shared
    FROM likes a JOIN likes b ON a.userId = b.userId AND a.movieId <> b.movieId
    GROUP BY ALL HAVING count(*) >= 5),
scored AS (
    SELECT p.movieId, other, shared, shared::DOUBLE / (f.n + g.n - shared) AS similarity
    FROM pairs p JOIN fans f ON f.movieId = p.movieId JOIN fans g ON g.movieId = p.other),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, other) AS rank FROM scored)
SELECT r.movieId, r.rank::INT AS rank, r.other AS similar_movie_id, m.title, r.shared AS shared_users, r.similarity
FROM ranked r JOIN raw_movies m ON m.movieId = r.other WHERE r.rank <= 10
