SELECT id, strftime(alert_date, '%Y-%m-%d %H:%M') AS alert_date, feature_name, round_even(drift_score, 4) AS drift_score,
       round_even(threshold, 4) AS threshold, CASE WHEN alert_triggered THEN 'ALERT' ELSE 'OK' END AS status, notes
FROM drift_alerts WHERE feature_name IN ('rating_distribution_ks', 'rating_mean', 'rating_std') AND alert_triggered
