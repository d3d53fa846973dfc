WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path
             ORDER BY listed_at DESC, modified_at DESC, file_size_bytes DESC NULLS LAST) AS rn
    FROM lake_files WHERE NOT is_directory) WHERE rn = 1
), cn AS (
  SELECT *, replace(file_path, '\', '/') AS np,
         CASE WHEN strpos(replace(file_path, '\', '/'), '/Files/') > 0
              THEN left(replace(file_path, '\', '/'), strpos(replace(file_path, '\', '/'), '/Files/') + 6) ELSE '' END AS root
  FROM cur
), tf AS (
  SELECT *, string_split(substr(np, length(root) + 1), '/') AS segs FROM cn
), tbl AS (
  SELECT *, CASE WHEN len(segs) >= 4 AND segs[1] = 'tables'
                 THEN root || 'tables/' || segs[2] || '/' || segs[3] || '/' END AS table_folder FROM tf
)
SELECT table_folder, count(*) AS file_count, sum(coalesce(file_size_bytes, 0))::BIGINT AS total_bytes,
       sum(coalesce(file_size_bytes, 0)) / count(*) AS avg_bytes
FROM tbl WHERE table_folder IS NOT NULL AND ends_with(file_name, '.parquet') GROUP BY 1
HAVING count(*) >= 2 AND sum(coalesce(file_size_bytes, 0)) / count(*) < 33554432
