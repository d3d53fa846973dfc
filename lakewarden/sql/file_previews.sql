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
, cel AS (SELECT DISTINCT file_path, row_no, position, value FROM file_cells
          WHERE file_path IN (SELECT file_path FROM ok)),
r AS (SELECT * FROM (SELECT file_path, row_no, dense_rank() OVER (PARTITION BY file_path ORDER BY row_no) AS dr
                     FROM (SELECT DISTINCT file_path, row_no FROM cel)) WHERE dr <= 5)
SELECT r.file_path, r.row_no,
  '{' || coalesce((SELECT string_agg(to_json(fld.column_name) || ':' || coalesce(to_json(c.value), 'null'), ',' ORDER BY fld.position)
        FROM fld LEFT JOIN cel c ON c.file_path = fld.file_path AND c.row_no = r.row_no AND c.position = fld.position
        WHERE fld.file_path = r.file_path), '') || '}' AS sample_json
FROM r
