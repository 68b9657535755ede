WITH f AS (
  SELECT file_name, count(*) AS n_rows, count(batch_id) AS n_with_batch_id,
         count(*) FILTER (WHERE batch_id = regexp_extract(file_name, '^(batch_w[0-9]+)\.parquet$', 1)) AS own,
         count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS n_missing_rating,
         count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND NOT rating BETWEEN 0.5 AND 5.0) AS n_out_of_range,
         regexp_extract(file_name, '^(batch_w[0-9]+)\.parquet$', 1) AS name
  FROM incoming_ratings GROUP BY file_name),
a AS (SELECT *, CASE WHEN name = '' THEN 0 WHEN n_with_batch_id = 0 THEN n_rows ELSE own END AS acc FROM f)
SELECT file_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_with_batch_id AS BIGINT) AS n_with_batch_id,
       CASE WHEN name <> '' AND n_with_batch_id = 0 THEN name END AS stamped_batch_id,
       CAST(acc AS BIGINT) AS n_accepted, CAST(n_rows - acc AS BIGINT) AS n_quarantined,
       CAST(n_missing_rating AS BIGINT) AS n_missing_rating, CAST(n_out_of_range AS BIGINT) AS n_out_of_range
FROM a ORDER BY TRY_CAST(substr(name, 8) AS INTEGER) NULLS LAST, file_name
