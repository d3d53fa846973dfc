WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path
             ORDER BY listed_at DESC, modified_at DESC, file_size_bytes DESC NULLS LAST) AS rn
    FROM lake_files WHERE NOT is_directory) WHERE rn = 1
), n AS (SELECT file_path, replace(file_path, '\', '/') AS p FROM cur)
SELECT file_path,
       CASE WHEN strpos(p, '/') > 0
            THEN left(p, length(p) - length(split_part(p, '/', -1)) - 1) ELSE '' END AS folder
FROM n
