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
, cel AS (SELECT DISTINCT file_path, row_no, position, value FROM file_cells),
rc AS (SELECT file_path, count(DISTINCT row_no) AS n FROM cel GROUP BY 1),
nn AS (SELECT file_path, position, count(DISTINCT row_no) AS k FROM cel WHERE value IS NOT NULL GROUP BY 1, 2),
pf AS (
  SELECT fld.file_path, fld.position, column_name, coalesce(rc.n, 0) AS n,
         coalesce(rc.n, 0) - coalesce(nn.k, 0) AS nulls,
         max(fld.position) OVER (PARTITION BY fld.file_path, column_name) AS lastpos
  FROM fld LEFT JOIN rc USING (file_path) LEFT JOIN nn USING (file_path, position)
)
SELECT ok.file_path, coalesce(rc.n, 0) AS row_count,
  CASE WHEN coalesce(rc.n, 0) > 0 THEN
    coalesce((SELECT map_from_entries(list(struct_pack(k := column_name, v := ((nulls * 20000 + n) // nullif(2 * n, 0)) / 100.0) ORDER BY position))
     FROM pf WHERE pf.file_path = ok.file_path AND pf.position = pf.lastpos), MAP {}) END AS null_pct_per_col,
  CASE WHEN coalesce(rc.n, 0) > 0 THEN
    (SELECT list(column_name ORDER BY position) FROM pf WHERE pf.file_path = ok.file_path AND nulls > 0) END AS has_nulls_in_cols
FROM ok LEFT JOIN rc USING (file_path)
