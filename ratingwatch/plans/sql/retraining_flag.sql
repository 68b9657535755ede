SELECT CAST(count(*) AS BIGINT) AS fired,
       CASE WHEN count(*) > 0 THEN '🚨 RETRAINING NEEDED' ELSE '✅ NO ACTION REQUIRED' END AS recommendation
FROM drift_alerts WHERE alert_triggered AND alert_date > TIMESTAMP '2024-07-25 00:00:00' - INTERVAL 24 HOUR AND alert_date <= TIMESTAMP '2024-07-25 00:00:00'
