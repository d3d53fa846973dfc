SELECT * FROM (
  SELECT notebook_name, row_number() OVER (PARTITION BY notebook_name ORDER BY duration_sec DESC, log_id)::INT AS rank,
         log_id, pipeline_run_id, duration_sec, start_time
  FROM execution_log WHERE duration_sec IS NOT NULL) WHERE rank <= 5
