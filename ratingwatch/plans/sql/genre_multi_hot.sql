WITH v AS (SELECT list_sort(list(DISTINCT genre)) AS vocabulary
           FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM raw_movies WHERE genres IS NOT NULL))
SELECT movieId,
       list_transform(vocabulary, lambda g: CASE WHEN genres IS NOT NULL AND list_contains(string_split(genres, '|'), g) THEN 1 ELSE 0 END) AS genre_flags,
       vocabulary
FROM raw_movies, v
