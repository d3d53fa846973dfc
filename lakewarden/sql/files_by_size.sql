WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path
             ORDER BY listed_at DESC, modified_at DESC, file_size_bytes DESC NULLS LAST) AS rn
    FROM lake_files WHERE NOT is_directory) WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY file_size_bytes DESC NULLS LAST, file_path) AS rank, file_path, file_name, file_size_bytes
FROM cur
