WITH r AS (SELECT count(*) AS rc, count(*) FILTER (WHERE alert_triggered) AS ta FROM drift_alerts
           WHERE alert_date > TIMESTAMP '2024-07-25 00:00:00' - INTERVAL 168 HOUR AND alert_date <= TIMESTAMP '2024-07-25 00:00:00'),
b AS (SELECT count(*) AS br FROM ratings_buffer)
SELECT CAST(rc AS BIGINT) AS recent_checks, CAST(ta AS BIGINT) AS triggered_alerts, CAST(br AS BIGINT) AS buffer_rows,
       rc > 0 AS has_recent_checks, ta >= 1 AS enough_alerts, br >= 50000 AS enough_rows,
       rc > 0 AND ta >= 1 AND br >= 50000 AS retrain, CAST(greatest(0, 50000 - br) AS BIGINT) AS rows_short
FROM r, b
