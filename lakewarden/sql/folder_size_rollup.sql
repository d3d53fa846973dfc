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
, parts AS (
  SELECT file_path, coalesce(file_size_bytes, 0) AS b, rtrim(root, '/') AS r,
         string_split(substr(np, length(root) + 1), '/') AS segs FROM cn
), anc AS (
  SELECT file_path, b, unnest(generate_series(0, len(segs) - 1)) AS d, r, segs FROM parts
)
SELECT CASE WHEN d = 0 THEN r ELSE r || '/' || array_to_string(segs[1:d], '/') END AS folder, min(d)::INT AS depth,
       count(*) AS files, sum(b)::BIGINT AS bytes
FROM anc GROUP BY 1
