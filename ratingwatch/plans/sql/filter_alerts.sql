SELECT * FROM drift_alerts WHERE feature_name IN ('rating_distribution_ks', 'rating_mean', 'rating_std') AND alert_triggered
ORDER BY alert_date DESC, id DESC
