SELECT CAST(row_number() OVER (ORDER BY alert_date DESC, id DESC) AS INTEGER) AS position, *
FROM drift_alerts ORDER BY alert_date DESC, id DESC LIMIT 5
