WITH p AS (SELECT batch_id, user_id, movie_id, max(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS p
           FROM score_replies WHERE batch_id IN ('batch_w6', 'batch_w7', 'batch_w8') GROUP BY batch_id, user_id, movie_id),
b AS (SELECT unnest(['batch_w6', 'batch_w7', 'batch_w8']) AS batch_id),
j AS (SELECT b.batch_id, r.batch_id AS found, r.rating, p.p, p.p IS NOT NULL AND NOT isnan(p.p) AND r.rating IS NOT NULL AND NOT isnan(r.rating) AS ok
      FROM b LEFT JOIN ratings_buffer r ON r.batch_id = b.batch_id LEFT JOIN p ON r.batch_id = p.batch_id AND r.userId = p.user_id AND r.movieId = p.movie_id),
e AS (SELECT batch_id, count(found) AS n_rows, count(*) FILTER (WHERE ok) AS n_scored,
             avg(CASE WHEN ok THEN abs(p - rating) END) AS mae, sqrt(avg(CASE WHEN ok THEN (p - rating) * (p - rating) END)) AS rmse
      FROM j GROUP BY batch_id)
SELECT batch_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_scored AS BIGINT) AS n_scored, CAST(n_rows - n_scored AS BIGINT) AS n_missing,
       mae, rmse, (mae / 0.79 - 1) * 100 AS mae_change_pct, (rmse / 1.02 - 1) * 100 AS rmse_change_pct,
       coalesce(mae > CAST(0.79 AS DOUBLE) * 1.1, false) OR coalesce(rmse > CAST(1.02 AS DOUBLE) * 1.1, false) AS degraded
FROM e ORDER BY batch_id
