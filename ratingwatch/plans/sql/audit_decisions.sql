WITH seen AS (
    SELECT d.id, count(a.id) AS recent_checks, count(a.id) FILTER (a.alert_triggered) AS triggered_alerts,
           (max({'at': a.alert_date, 'id': a.id, 'score': a.drift_score}) FILTER (a.alert_triggered)).score AS score
    FROM retraining_decisions d LEFT JOIN drift_alerts a
      ON a.alert_date > d.decision_date - INTERVAL 168 HOURS AND a.alert_date <= d.decision_date
    GROUP BY d.id),
judged AS (
    SELECT d.*, recent_checks, triggered_alerts, score,
           triggered_alerts >= 1 AND buffer_size >= 50000 AS should_retrain,
           lower(decision) LIKE '%trigger%' AS did_retrain
    FROM retraining_decisions d JOIN seen USING (id))
SELECT id, decision_date, decision, buffer_size, recent_checks, triggered_alerts, should_retrain, did_retrain,
       CASE WHEN should_retrain THEN score END AS expected_score,
       CASE WHEN should_retrain = did_retrain THEN 'correct' WHEN should_retrain THEN 'missed' ELSE 'unneeded' END AS verdict
FROM judged
