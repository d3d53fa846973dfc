-- Current listing: latest row per path, directories dropped.
SELECT file_name, file_path, file_size_bytes, false AS is_directory
FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path
           ORDER BY listed_at DESC, modified_at DESC, file_size_bytes DESC NULLS LAST) AS rn
  FROM lake_files WHERE NOT is_directory
) WHERE rn = 1
