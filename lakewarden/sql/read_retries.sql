WITH d AS (SELECT DISTINCT file_path, attempted_at, error_message FROM file_reads),
last AS (SELECT * FROM (SELECT file_path, error_message, row_number() OVER (PARTITION BY file_path
           ORDER BY attempted_at DESC, (error_message IS NOT NULL) DESC, error_message DESC) AS rn FROM d) WHERE rn = 1)
SELECT d.file_path, count(*) AS attempts, count(d.error_message) AS failures, any_value(last.error_message IS NULL) AS final_ok
FROM d JOIN last USING (file_path) GROUP BY d.file_path HAVING count(*) > 1
