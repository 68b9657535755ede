WITH stored AS (SELECT batch_id, count(*) AS c FROM ratings_buffer WHERE batch_id IS NOT NULL GROUP BY batch_id)
SELECT coalesce(s.batch_id, l.batch_id) AS batch_id, CAST(coalesce(s.c, 0) AS BIGINT) AS stored_count,
       l.record_count AS logged_count, l.status,
       coalesce(s.c IS NOT NULL AND l.batch_id IS NOT NULL AND s.c = l.record_count, false) AS matches
FROM stored s FULL OUTER JOIN ingestion_metadata l ON s.batch_id = l.batch_id
ORDER BY 1
