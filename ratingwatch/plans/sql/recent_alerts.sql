SELECT * FROM drift_alerts WHERE alert_date > TIMESTAMP '2024-07-25 00:00:00' - INTERVAL 168 HOUR AND alert_date <= TIMESTAMP '2024-07-25 00:00:00'
ORDER BY alert_date DESC, id DESC
