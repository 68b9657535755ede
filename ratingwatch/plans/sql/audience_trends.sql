WITH rows AS (
    SELECT userId, rating, make_timestamp(timestamp * 1000000)::DATE AS day
    FROM raw_ratings WHERE timestamp >= 0 AND timestamp < 4102444800),
units AS (SELECT unnest(['day', 'week', 'month', 'quarter', 'year']) AS unit,
                 unnest([INTERVAL 1 DAY, INTERVAL 7 DAY, INTERVAL 1 MONTH, INTERVAL 3 MONTH, INTERVAL 1 YEAR]) AS step),
placed AS (
    SELECT unit, date_trunc(unit, day)::DATE AS period_start, userId, rating,
           date_trunc(unit, min(day) OVER (PARTITION BY userId))::DATE AS joined
    FROM rows CROSS JOIN units),
counted AS (
    SELECT unit, period_start, count(*) AS n, avg(rating) FILTER (NOT isnan(rating)) AS mean, count(DISTINCT userId) AS active,
           count(DISTINCT userId) FILTER (joined = period_start) AS new
    FROM placed GROUP BY ALL),
calendar AS (
    SELECT unit, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, step))::DATE AS period_start
    FROM (SELECT unit, min(period_start) AS lo, max(period_start) AS hi FROM counted GROUP BY unit) JOIN units USING (unit))
SELECT unit, period_start, coalesce(n, 0) AS n_ratings, mean AS mean_rating, coalesce(active, 0) AS active_users,
       coalesce(new, 0) AS new_users, coalesce(active - new, 0) AS returning_users
FROM calendar LEFT JOIN counted USING (unit, period_start)
