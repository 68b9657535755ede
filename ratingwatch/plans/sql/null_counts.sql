SELECT 'userId' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count("userId") AS BIGINT) AS non_null,
       count(*) = count("userId") AS passed FROM ratings
UNION ALL
SELECT 'movieId' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count("movieId") AS BIGINT) AS non_null,
       count(*) = count("movieId") AS passed FROM ratings
UNION ALL
SELECT 'rating' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count("rating") AS BIGINT) AS non_null,
       count(*) = count("rating") AS passed FROM ratings
UNION ALL
SELECT 'timestamp' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count("timestamp") AS BIGINT) AS non_null,
       count(*) = count("timestamp") AS passed FROM ratings
UNION ALL
SELECT 'data_split' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count("data_split") AS BIGINT) AS non_null,
       count(*) = count("data_split") AS passed FROM ratings
UNION ALL
SELECT 'loaded_at' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count("loaded_at") AS BIGINT) AS non_null,
       count(*) = count("loaded_at") AS passed FROM ratings
