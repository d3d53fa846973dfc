WITH p AS (
  SELECT pipeline_run_id, delivered_at, payload,
         coalesce(pj IS NOT NULL AND json_type(pj) = 'OBJECT'
                  AND json_type(pj, '$.notebook_name') = 'VARCHAR'
                  AND length(json_extract_string(pj, '$.notebook_name')) > 0, false) AS valid,
         json_extract_string(pj, '$.notebook_name') AS notebook_name,
         upper(trim(json_extract_string(pj, '$.status'))) AS status,
         json_extract_string(pj, '$.start_time') AS st, json_extract_string(pj, '$.end_time') AS et,
         nullif(json_extract_string(pj, '$.error_message'), '') AS err
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM run_payloads)
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(st, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(replace(regexp_extract(st, '^([^Z+]*?)(Z|[+-]\d{2}:\d{2})?$', 1), 'T', ' ') AS TIMESTAMP)
           - to_minutes(coalesce(CASE WHEN regexp_matches(st, '[+-]\d{2}:\d{2}$')
                 THEN (CASE WHEN substr(st, -6, 1) = '-' THEN -1 ELSE 1 END) * (substr(st, -5, 2)::INT * 60 + substr(st, -2, 2)::INT) END, 0)) END AS start_time,
    CASE WHEN regexp_full_match(et, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(replace(regexp_extract(et, '^([^Z+]*?)(Z|[+-]\d{2}:\d{2})?$', 1), 'T', ' ') AS TIMESTAMP)
           - to_minutes(coalesce(CASE WHEN regexp_matches(et, '[+-]\d{2}:\d{2}$')
                 THEN (CASE WHEN substr(et, -6, 1) = '-' THEN -1 ELSE 1 END) * (substr(et, -5, 2)::INT * 60 + substr(et, -2, 2)::INT) END, 0)) END AS end_time
  FROM p WHERE valid
), o AS (
  SELECT pipeline_run_id, notebook_name, status, start_time, end_time,
         CASE WHEN coalesce(status, '') <> 'SUCCESS' THEN err END AS error_message, delivered_at
  FROM (SELECT *, row_number() OVER (PARTITION BY pipeline_run_id, notebook_name ORDER BY delivered_at, payload) AS rn FROM t)
  WHERE rn = 1
)
, n AS (
  SELECT (SELECT max(log_id) FROM execution_log) + row_number() OVER (ORDER BY delivered_at, pipeline_run_id, notebook_name) AS log_id,
         pipeline_run_id, notebook_name, status, start_time, end_time,
         (trunc(date_diff('microsecond', start_time, end_time) / 1000000.0))::INT AS duration_sec, error_message,
         TIMESTAMP '2025-01-01 00:00:00' AS logged_at
  FROM o WHERE status IS NOT NULL
    AND (pipeline_run_id, notebook_name) NOT IN (SELECT (pipeline_run_id, notebook_name) FROM execution_log)
)
SELECT * FROM execution_log UNION ALL SELECT * FROM n
