SELECT data_split, CAST(count(*) AS BIGINT) AS count, round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS percent
FROM ratings GROUP BY data_split ORDER BY data_split NULLS FIRST
