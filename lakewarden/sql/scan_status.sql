WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path
             ORDER BY listed_at DESC, modified_at DESC, file_size_bytes DESC NULLS LAST) AS rn
    FROM lake_files WHERE NOT is_directory) WHERE rn = 1
), ext AS (
  SELECT file_path, CASE WHEN strpos(file_name, '.') > 0
         THEN lower('.' || split_part(file_name, '.', -1)) ELSE '' END AS e FROM cur
), att AS (
  SELECT * FROM (
    SELECT file_path, error_message, row_number() OVER (PARTITION BY file_path
           ORDER BY attempted_at DESC, (error_message IS NOT NULL) DESC, error_message DESC) AS rn
    FROM (SELECT DISTINCT * FROM file_reads)) WHERE rn = 1
), s AS (
  SELECT ext.file_path, e, e IN ('.csv', '.tsv', '.parquet', '.json', '.delta', '.avro', '.orc') AS sup,
         att.file_path IS NOT NULL AS tried, att.error_message AS err
  FROM ext LEFT JOIN att USING (file_path)
)
SELECT file_path, sup AS is_supported,
       CASE WHEN sup AND tried AND err IS NULL THEN substr(e, 2) END AS format_read_as,
       CASE WHEN NOT sup THEN 'unsupported_format'
            WHEN NOT tried OR err IS NOT NULL THEN 'read_error' ELSE 'success' END AS scan_status,
       CASE WHEN sup AND tried AND err IS NOT NULL THEN err END AS scan_error
FROM s
