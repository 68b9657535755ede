WITH e AS (SELECT batch_id, count(*) AS c FROM ratings_buffer WHERE batch_id IS NOT NULL GROUP BY batch_id),
known AS (SELECT l.id, l.batch_id, CASE WHEN e.batch_id IS NOT NULL THEN TIMESTAMP '2024-06-05 00:00:00' ELSE l.ingestion_date END AS ingestion_date,
                 CASE WHEN e.batch_id IS NOT NULL THEN e.c ELSE l.record_count END AS record_count,
                 CASE WHEN e.batch_id IS NOT NULL THEN 'completed' ELSE l.status END AS status, l.notes
          FROM ingestion_metadata l LEFT JOIN e ON l.batch_id = e.batch_id),
fresh AS (SELECT e.batch_id, e.c, CASE WHEN regexp_full_match(e.batch_id, 'batch_w[0-9]+') THEN TRY_CAST(substr(e.batch_id, 8) AS INTEGER) END AS bn FROM e
          WHERE e.batch_id NOT IN (SELECT batch_id FROM ingestion_metadata))
SELECT id, batch_id, ingestion_date, CAST(record_count AS BIGINT) AS record_count, status, notes FROM known
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM ingestion_metadata) + row_number() OVER (ORDER BY bn NULLS LAST, batch_id) AS BIGINT),
       batch_id, TIMESTAMP '2024-06-05 00:00:00', CAST(c AS BIGINT), 'completed', 'Weekly batch ' || bn || ' ingested successfully'
FROM fresh
