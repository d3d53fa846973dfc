SELECT logged_at::DATE AS day, notebook_name, count(*) AS runs, count(*) FILTER (WHERE status = 'FAILED') AS failures,
       sum(duration_sec)::BIGINT AS total_duration_sec, avg(duration_sec) AS avg_duration_sec
FROM execution_log GROUP BY GROUPING SETS ((logged_at::DATE, notebook_name), (logged_at::DATE))
