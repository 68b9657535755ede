SELECT id, feature_name, alert_date, CAST(alert_date AS DATE) AS day, drift_score, threshold, alert_triggered
FROM drift_alerts ORDER BY feature_name, alert_date, id
