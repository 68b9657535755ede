SELECT CAST(row_number() OVER (ORDER BY decision_date DESC, id DESC) AS INTEGER) AS position, *
FROM retraining_decisions ORDER BY decision_date DESC, id DESC LIMIT 5
