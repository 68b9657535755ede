SELECT 'train' AS set_name, CAST(count(*) AS BIGINT) AS row_count, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM ratings WHERE data_split = 'train'
UNION ALL SELECT 'buffer', count(*), min("timestamp"), max("timestamp") FROM ratings_buffer
UNION ALL SELECT 'test', count(*), min("timestamp"), max("timestamp") FROM ratings WHERE data_split = 'test'
UNION ALL SELECT 'combined', count(*), min(ts), max(ts) FROM (
  SELECT "timestamp" AS ts FROM ratings WHERE data_split = 'train' UNION ALL SELECT "timestamp" FROM ratings_buffer)
