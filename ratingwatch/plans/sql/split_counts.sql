SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE data_split = 'train') AS BIGINT) AS train_rows,
       CAST(count(*) FILTER (WHERE data_split = 'test') AS BIGINT) AS test_rows
FROM ratings
