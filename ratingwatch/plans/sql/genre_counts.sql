WITH e AS (SELECT unnest(string_split(genres, '|')) AS genre FROM raw_movies WHERE genres IS NOT NULL),
c AS (SELECT genre, count(*) AS count FROM e GROUP BY genre)
SELECT CAST(row_number() OVER (ORDER BY count DESC, genre) AS INTEGER) AS rank, genre, CAST(count AS BIGINT) AS count
FROM c ORDER BY count DESC, genre LIMIT 10
