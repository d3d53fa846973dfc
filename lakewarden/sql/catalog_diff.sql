WITH c1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path
           ORDER BY listed_at DESC, modified_at DESC, file_size_bytes DESC NULLS LAST) AS rn
    FROM lake_files WHERE NOT is_directory AND listed_at < TIMESTAMP '2024-07-01 00:00:00') WHERE rn = 1
), c2 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path
           ORDER BY listed_at DESC, modified_at DESC, file_size_bytes DESC NULLS LAST) AS rn
    FROM lake_files WHERE NOT is_directory AND listed_at < TIMESTAMP '2025-01-01 00:00:00') WHERE rn = 1
)
SELECT c2.file_path, CASE WHEN c1.file_path IS NULL THEN 'added' ELSE 'changed' END AS change,
       c1.file_size_bytes AS old_size, c2.file_size_bytes AS new_size, c1.modified_at AS old_modified, c2.modified_at AS new_modified
FROM c2 LEFT JOIN c1 USING (file_path)
WHERE c1.file_path IS NULL OR c1.file_size_bytes IS DISTINCT FROM c2.file_size_bytes OR c1.modified_at IS DISTINCT FROM c2.modified_at
