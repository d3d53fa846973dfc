WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path
             ORDER BY listed_at DESC, modified_at DESC, file_size_bytes DESC NULLS LAST) AS rn
    FROM lake_files WHERE NOT is_directory) WHERE rn = 1
), s AS (
  SELECT file_path, unnest(generate_series(1, len(string_split(replace(file_path, '\', '/'), '/')) - 1)) AS i,
         string_split(replace(file_path, '\', '/'), '/') AS parts
  FROM cur
), k AS (
  SELECT file_path, i, parts[i] AS seg FROM s
)
SELECT cur.file_path,
       (SELECT list(split_part(seg, '=', 1) ORDER BY i) FROM k
        WHERE k.file_path = cur.file_path AND strpos(seg, '=') > 1 AND length(seg) > strpos(seg, '=')) AS partition_columns
FROM cur
