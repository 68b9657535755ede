SELECT id, strftime(decision_date, '%Y-%m-%d %H:%M') AS decision_date, decision, reason,
       coalesce(format('{:,}', buffer_size), 'N/A') AS buffer_size,
       coalesce(printf('%.4f', drift_score), 'N/A') AS drift_score, coalesce(drift_score, 0.001) AS plot_score, notes
FROM retraining_decisions ORDER BY id
