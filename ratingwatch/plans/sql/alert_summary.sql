SELECT CAST(count(*) AS BIGINT) AS n_checks, CAST(count(*) FILTER (WHERE alert_triggered) AS BIGINT) AS n_triggered,
       max(drift_score) AS max_score, max(alert_date) AS latest_check
FROM drift_alerts
