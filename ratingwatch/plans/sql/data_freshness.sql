WITH l AS (SELECT max(ingested_at) AS latest_ingestion FROM ratings_buffer),
a AS (SELECT latest_ingestion, CAST(epoch(TIMESTAMP '2024-07-25 00:00:00') - epoch(latest_ingestion) AS BIGINT) AS age FROM l)
SELECT latest_ingestion, age AS age_seconds,
       CASE WHEN age IS NULL THEN 'no_data' WHEN age < 3600 THEN 'minutes' WHEN age < 86400 THEN 'hours' ELSE 'days' END AS unit,
       CAST(CASE WHEN age < 3600 THEN floor(age / 60) WHEN age < 86400 THEN floor(age / 3600) ELSE floor(age / 86400) END AS BIGINT) AS amount
FROM a
