WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path
             ORDER BY listed_at DESC, modified_at DESC, file_size_bytes DESC NULLS LAST) AS rn
    FROM lake_files WHERE NOT is_directory) WHERE rn = 1
)
SELECT file_path, file_name, CASE WHEN left(file_name, 1) = '_' THEN 'marker' ELSE 'hidden' END AS kind, file_size_bytes
FROM cur WHERE left(file_name, 1) IN ('_', '.')
