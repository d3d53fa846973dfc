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
), st AS (
  SELECT cur.file_path, cur.file_name, cur.file_size_bytes, cur.modified_at, e,
         e IN ('.csv', '.tsv', '.parquet', '.json', '.delta', '.avro', '.orc') AS is_supported,
         CASE WHEN NOT e IN ('.csv', '.tsv', '.parquet', '.json', '.delta', '.avro', '.orc') THEN 'unsupported_format'
              WHEN att.file_path IS NULL OR att.error_message IS NOT NULL THEN 'read_error' ELSE 'success' END AS scan_status,
         att.error_message AS err
  FROM (SELECT *, CASE WHEN strpos(file_name, '.') > 0 THEN lower('.' || split_part(file_name, '.', -1)) ELSE '' END AS e FROM cur) cur
  LEFT JOIN att USING (file_path)
), ok AS (SELECT file_path FROM st WHERE scan_status = 'success'
), fld AS (
  SELECT DISTINCT ON (file_path, position) file_path, position, column_name, column_type, nullable
  FROM file_fields WHERE file_path IN (SELECT file_path FROM ok)
), cel AS (SELECT DISTINCT file_path, row_no, position, value FROM file_cells WHERE file_path IN (SELECT file_path FROM ok)
), rc AS (SELECT file_path, count(DISTINCT row_no) AS n FROM cel GROUP BY 1
), nn AS (SELECT file_path, position, count(DISTINCT row_no) AS k FROM cel WHERE value IS NOT NULL GROUP BY 1, 2
), pf AS (
  SELECT fld.file_path, fld.position, column_name, coalesce(rc.n, 0) AS n,
         coalesce(rc.n, 0) - coalesce(nn.k, 0) AS nulls,
         max(fld.position) OVER (PARTITION BY fld.file_path, column_name) AS lastpos
  FROM fld LEFT JOIN rc USING (file_path) LEFT JOIN nn USING (file_path, position)
), descr AS (
  SELECT ok.file_path, count(fld.position)::INT AS column_count,
         coalesce(list(column_name ORDER BY position) FILTER (WHERE fld.position IS NOT NULL), []) AS column_names,
         coalesce(list(column_name || ': ' || column_type ORDER BY position) FILTER (WHERE fld.position IS NOT NULL), []) AS column_types,
         left(sha256(coalesce(array_to_string(list_sort(list(lower(column_name)) FILTER (WHERE fld.position IS NOT NULL)), '|'), '')), 12) AS schema_fingerprint
  FROM ok LEFT JOIN fld USING (file_path) GROUP BY ok.file_path
), prof AS (
  SELECT ok.file_path, coalesce(rc.n, 0) AS row_count,
    CASE WHEN coalesce(rc.n, 0) > 0 THEN
      coalesce((SELECT map_from_entries(list(struct_pack(k := column_name, v := ((nulls * 20000 + n) // nullif(2 * n, 0)) / 100.0) ORDER BY position))
       FROM pf WHERE pf.file_path = ok.file_path AND pf.position = pf.lastpos), MAP {}) END AS null_pct_per_col,
    CASE WHEN coalesce(rc.n, 0) > 0 THEN
      (SELECT list(column_name ORDER BY position) FROM pf WHERE pf.file_path = ok.file_path AND nulls > 0) END AS has_nulls_in_cols
  FROM ok LEFT JOIN rc USING (file_path)
), tfiles AS (
  SELECT st.file_path, st.modified_at, split_part(substr(np, length(base) + 1), '/', 1) AS table_name
  FROM (SELECT st.*, replace(st.file_path, '\', '/') AS np,
               (CASE WHEN strpos(replace(st.file_path, '\', '/'), '/Files/') > 0
                     THEN left(replace(st.file_path, '\', '/'), strpos(replace(st.file_path, '\', '/'), '/Files/') + 6) ELSE '' END) || 'tables/erp/' AS base
        FROM st WHERE scan_status = 'success' AND ends_with(file_name, '.parquet')) st
  WHERE starts_with(np, base) AND strpos(substr(np, length(base) + 1), '/') > 1
), tfld AS (
  SELECT tfiles.table_name, fld.* FROM fld JOIN tfiles USING (file_path)
), mcols AS (
  SELECT table_name, column_name, arg_min(position, (file_path, position)) AS p, min(file_path) FILTER (WHERE true) AS fp0,
         min((file_path, position)) AS firstkey, count(DISTINCT file_path) AS file_count,
         CASE WHEN count(DISTINCT column_type) = 1 THEN min(column_type) END AS column_type,
         count(DISTINCT column_type) > 1 AS conflict
  FROM tfld GROUP BY 1, 2
), pk AS (
  SELECT table_name, file_path, unnest(generate_series(1, len(segs))) AS i, segs FROM (
    SELECT table_name, file_path, string_split(replace(file_path, '\', '/'), '/')[1:-2] AS segs FROM tfiles)
), pkeys AS (
  SELECT table_name, split_part(segs[i], '=', 1) AS column_name, min((file_path, i)) AS firstkey, count(DISTINCT file_path) AS file_count
  FROM pk WHERE strpos(segs[i], '=') > 1 AND length(segs[i]) > strpos(segs[i], '=') GROUP BY 1, 2
), merged AS (
  SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY grp, firstkey)::INT AS position,
         column_name, column_type, file_count, conflict, grp = 1 AS is_partition
  FROM (SELECT table_name, column_name, 0 AS grp, firstkey, column_type, file_count, conflict FROM mcols
        UNION ALL
        SELECT table_name, column_name, 1, firstkey, NULL, file_count, false FROM pkeys
        WHERE (table_name, column_name) NOT IN (SELECT (table_name, column_name) FROM mcols))
), okt AS (
  SELECT table_name FROM tfiles GROUP BY 1
  HAVING table_name NOT IN (SELECT table_name FROM mcols WHERE conflict)
), trows AS (
  SELECT t.table_name, count(*) AS row_count FROM (SELECT DISTINCT file_path, row_no FROM cel) c JOIN tfiles t USING (file_path) GROUP BY 1
), tvals AS (
  SELECT f.table_name, f.column_name, count(*) AS non_null, count(DISTINCT c.value) AS dc
  FROM (SELECT DISTINCT file_path, row_no, position, value FROM cel WHERE value IS NOT NULL) c
  JOIN tfld f USING (file_path, position) GROUP BY 1, 2
), tprof AS (
  SELECT m.table_name, m.column_name, m.position, r.row_count, r.row_count - coalesce(v.non_null, 0) AS null_count,
         ((r.row_count - coalesce(v.non_null, 0)) * 20000 + r.row_count) // (2 * r.row_count) / 100.0 AS null_pct,
         coalesce(v.dc, 0) AS distinct_count,
         r.row_count - coalesce(v.non_null, 0) = 0 AND coalesce(v.dc, 0) = r.row_count AS likely_pk_candidate
  FROM merged m JOIN okt USING (table_name) JOIN trows r USING (table_name)
  LEFT JOIN tvals v ON v.table_name = m.table_name AND v.column_name = m.column_name
  WHERE NOT m.is_partition AND r.row_count > 0
)
, tabs AS (
  SELECT DISTINCT split_part(substr(np, length(base) + 1), '/', 1) AS table_name FROM (
    SELECT replace(file_path, '\', '/') AS np,
           (CASE WHEN strpos(replace(file_path, '\', '/'), '/Files/') > 0
                 THEN left(replace(file_path, '\', '/'), strpos(replace(file_path, '\', '/'), '/Files/') + 6) ELSE '' END) || 'tables/erp/' AS base
    FROM lake_files) WHERE starts_with(np, base) AND strpos(substr(np, length(base) + 1), '/') > 1
), stor AS (
  SELECT split_part(substr(np, length(base) + 1), '/', 1) AS table_name, count(*) AS file_count, sum(coalesce(file_size_bytes, 0)) AS total_bytes
  FROM (SELECT *, replace(file_path, '\', '/') AS np,
               (CASE WHEN strpos(replace(file_path, '\', '/'), '/Files/') > 0
                     THEN left(replace(file_path, '\', '/'), strpos(replace(file_path, '\', '/'), '/Files/') + 6) ELSE '' END) || 'tables/erp/' AS base
        FROM cur) WHERE ends_with(file_name, '.parquet') AND starts_with(np, base)
        AND len(string_split(substr(np, length(base) + 1), '/')) = 2
  GROUP BY 1
), conf AS (
  SELECT table_name, list_sort(list(column_name)) AS cols FROM mcols WHERE conflict GROUP BY 1
), readable AS (SELECT DISTINCT table_name FROM tfiles)
SELECT t.table_name,
       CASE WHEN r.table_name IS NULL OR c.table_name IS NOT NULL THEN 'failed' ELSE 'ok' END AS status,
       CASE WHEN r.table_name IS NULL THEN 'no readable files'
            WHEN c.table_name IS NOT NULL THEN 'type conflict: ' || array_to_string(c.cols, ', ') END AS error,
       coalesce(s.file_count, 0) AS file_count,
       round_even(coalesce(s.total_bytes, 0) / 1048576.0, 1) AS size_mb,
       CASE WHEN r.table_name IS NOT NULL AND c.table_name IS NULL THEN
         (SELECT count(*) FROM merged m WHERE m.table_name = t.table_name AND NOT is_partition)::INT END AS column_count,
       CASE WHEN r.table_name IS NOT NULL AND c.table_name IS NULL THEN
         coalesce((SELECT row_count FROM trows x WHERE x.table_name = t.table_name), 0) END AS row_count
FROM tabs t LEFT JOIN readable r USING (table_name) LEFT JOIN conf c USING (table_name) LEFT JOIN stor s USING (table_name)
