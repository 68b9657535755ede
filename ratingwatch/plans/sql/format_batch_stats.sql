SELECT batch_id, format('{:,}', count(*)) AS n_rows, round_even(avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END), 2) AS mean,
       round_even(stddev_samp(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END), 2) AS std,
       coalesce(strftime(min(ingested_at), '%Y-%m-%d %H:%M'), 'N/A') AS first_ingested_at
FROM ratings_buffer GROUP BY batch_id ORDER BY CASE WHEN regexp_full_match(batch_id, 'batch_w[0-9]+') THEN TRY_CAST(substr(batch_id, 8) AS INTEGER) END NULLS LAST, batch_id
