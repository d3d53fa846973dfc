WITH m AS (
  SELECT notebook_name, log_id, start_time, status = 'FAILED' AS f,
         sum(CASE WHEN status = 'FAILED' THEN 0 ELSE 1 END) OVER (PARTITION BY notebook_name ORDER BY start_time, log_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM execution_log WHERE start_time IS NOT NULL
)
SELECT notebook_name, arg_min(log_id, (start_time, log_id)) AS first_log_id, arg_max(log_id, (start_time, log_id)) AS last_log_id,
       count(*) AS length, min(start_time) AS first_start, max(start_time) AS last_start
FROM m WHERE f GROUP BY notebook_name, island HAVING count(*) >= 2
