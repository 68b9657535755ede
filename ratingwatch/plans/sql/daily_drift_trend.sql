SELECT CAST(alert_date AS DATE) AS day, feature_name, avg(drift_score) AS mean_score,
       CAST(count(*) AS BIGINT) AS n_checks, coalesce(bool_or(alert_triggered), false) AS any_triggered
FROM drift_alerts GROUP BY 1, 2 ORDER BY 1, 2
