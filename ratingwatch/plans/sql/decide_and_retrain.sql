WITH r AS (SELECT count(*) AS rc, count(*) FILTER (WHERE alert_triggered) AS ta FROM drift_alerts
           WHERE alert_date > TIMESTAMP '2024-07-25 00:00:00' - INTERVAL 168 HOUR AND alert_date <= TIMESTAMP '2024-07-25 00:00:00'),
b AS (SELECT count(*) AS br FROM ratings_buffer),
f AS (SELECT drift_score, feature_name FROM drift_alerts
      WHERE alert_triggered AND alert_date > TIMESTAMP '2024-07-25 00:00:00' - INTERVAL 168 HOUR AND alert_date <= TIMESTAMP '2024-07-25 00:00:00'
      ORDER BY alert_date DESC, id DESC LIMIT 1),
d AS (SELECT rc > 0 AND ta >= 1 AND br >= 50000 AS retrain, ta, br FROM r, b)
SELECT CAST((SELECT coalesce(max(id), 0) + 1 FROM retraining_decisions) AS BIGINT) AS id, TIMESTAMP '2024-07-25 00:00:00' AS decision_date,
       CASE WHEN retrain THEN 'trigger_actual' ELSE 'no_action' END AS decision,
       CASE WHEN retrain THEN 'drift_detected' ELSE 'criteria_not_met' END AS reason,
       CAST(br AS BIGINT) AS buffer_size,
       CASE WHEN retrain THEN coalesce((SELECT drift_score FROM f), 0.0) END AS drift_score,
       CASE WHEN retrain THEN 'Actual retraining successful. Feature: ' || coalesce((SELECT feature_name FROM f), 'unknown')
            ELSE 'No retraining needed. Triggered alerts: ' || ta || ', Buffer: ' || format('{:,}', br) END AS notes
FROM d
