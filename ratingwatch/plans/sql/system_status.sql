WITH f AS (SELECT * FROM drift_alerts WHERE alert_triggered ORDER BY alert_date DESC, id DESC LIMIT 1)
SELECT CASE WHEN (SELECT count(*) FROM f) > 0 THEN 'drift_detected' ELSE 'healthy' END AS status,
       (SELECT id FROM f) AS alert_id, (SELECT feature_name FROM f) AS feature_name,
       (SELECT drift_score FROM f) AS drift_score, (SELECT alert_date FROM f) AS alert_date
