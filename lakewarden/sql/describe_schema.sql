WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path
             ORDER BY listed_at DESC, modified_at DESC, file_size_bytes DESC NULLS LAST) AS rn
    FROM lake_files WHERE NOT is_directory) WHERE rn = 1
), att AS (
  SELECT * FROM (
    SELECT file_path, error_message, row_number() OVER (PARTITION BY file_path
           ORDER BY attempted_at DESC, (error_message IS NOT NULL) DESC, error_message DESC) AS rn
    FROM (SELECT DISTINCT * FROM file_reads)) WHERE rn = 1
), ok AS (
  SELECT cur.file_path FROM cur JOIN att USING (file_path)
  WHERE att.error_message IS NULL
    AND (CASE WHEN strpos(file_name, '.') > 0 THEN lower('.' || split_part(file_name, '.', -1)) ELSE '' END)
        IN ('.csv', '.tsv', '.parquet', '.json', '.delta', '.avro', '.orc')
), fld AS (
  SELECT DISTINCT ON (file_path, position) file_path, position, column_name, column_type, nullable
  FROM file_fields WHERE file_path IN (SELECT file_path FROM ok)
)
SELECT ok.file_path, count(fld.position)::INT AS column_count,
       coalesce(list(column_name ORDER BY position) FILTER (WHERE fld.position IS NOT NULL), []) AS column_names,
       coalesce(list(column_name || ': ' || column_type ORDER BY position) FILTER (WHERE fld.position IS NOT NULL), []) AS column_types
FROM ok LEFT JOIN fld USING (file_path) GROUP BY ok.file_path
