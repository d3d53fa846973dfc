WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path
             ORDER BY listed_at DESC, modified_at DESC, file_size_bytes DESC NULLS LAST) AS rn
    FROM lake_files WHERE NOT is_directory) WHERE rn = 1
), tabs AS (
  SELECT DISTINCT split_part(substr(np, length(base) + 1), '/', 1) AS table_name FROM (
    SELECT replace(file_path, '\', '/') AS np,
           (CASE WHEN strpos(replace(file_path, '\', '/'), '/Files/') > 0
                 THEN left(replace(file_path, '\', '/'), strpos(replace(file_path, '\', '/'), '/Files/') + 6) ELSE '' END) || 'tables/erp/' AS base
    FROM lake_files) WHERE starts_with(np, base) AND strpos(substr(np, length(base) + 1), '/') > 1
), stor AS (
  SELECT split_part(substr(np, length(base) + 1), '/', 1) AS table_name, count(*) AS file_count, sum(coalesce(file_size_bytes, 0)) AS total_bytes
  FROM (SELECT *, replace(file_path, '\', '/') AS np,
               (CASE WHEN strpos(replace(file_path, '\', '/'), '/Files/') > 0
                     THEN left(replace(file_path, '\', '/'), strpos(replace(file_path, '\', '/'), '/Files/') + 6) ELSE '' END) || 'tables/erp/' AS base
        FROM cur) WHERE ends_with(file_name, '.parquet') AND starts_with(np, base)
        AND len(string_split(substr(np, length(base) + 1), '/')) = 2
  GROUP BY 1
)
SELECT t.table_name, coalesce(s.file_count, 0) AS file_count, coalesce(s.total_bytes, 0)::BIGINT AS total_bytes,
       round_even(coalesce(s.total_bytes, 0) / 1048576.0, 1) AS size_mb
FROM tabs t LEFT JOIN stor s USING (table_name)
