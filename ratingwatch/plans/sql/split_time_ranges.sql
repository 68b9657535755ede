WITH s AS (SELECT * FROM (VALUES ('train'), ('test')) t(data_split)),
a AS (SELECT s.data_split, count(r.data_split) AS n, min(r."timestamp") AS f, max(r."timestamp") AS l
      FROM s LEFT JOIN ratings r USING (data_split) GROUP BY s.data_split)
SELECT data_split, CAST(n AS BIGINT) AS n_rows, make_timestamp(CAST(f AS BIGINT) * 1000000) AS earliest, make_timestamp(CAST(l AS BIGINT) * 1000000) AS latest,
       coalesce((SELECT l FROM a WHERE data_split = 'train') <= (SELECT f FROM a WHERE data_split = 'test'), false) AS train_before_test
FROM a ORDER BY data_split DESC
