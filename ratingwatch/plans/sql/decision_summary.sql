SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE lower(decision) LIKE '%trigger%') AS BIGINT) AS triggered,
       CAST(count(*) FILTER (WHERE decision = 'no_action') AS BIGINT) AS no_action
FROM retraining_decisions
