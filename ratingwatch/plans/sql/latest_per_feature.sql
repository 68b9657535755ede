SELECT id, alert_date, feature_name, drift_score, threshold, alert_triggered, notes FROM (
  SELECT *, row_number() OVER (PARTITION BY feature_name ORDER BY alert_date DESC, id DESC) AS rn FROM drift_alerts)
WHERE rn = 1 ORDER BY feature_name
