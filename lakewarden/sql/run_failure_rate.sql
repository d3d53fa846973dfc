SELECT notebook_name, strftime(logged_at, '%Y-%m') AS month, count(*) AS runs, count(*) FILTER (WHERE status = 'FAILED') AS failures,
       ((count(*) FILTER (WHERE status = 'FAILED')) * 20000 + count(*)) // (2 * count(*)) / 100.0 AS failure_pct
FROM execution_log GROUP BY 1, 2
