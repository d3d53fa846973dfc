-- Names t such that some path starts with <root>tables/erp/<t>/.
WITH p AS (
  SELECT replace(file_path, '\', '/') AS norm FROM lake_files
), b AS (
  SELECT norm, CASE WHEN strpos(norm, '/Files/') > 0
                    THEN left(norm, strpos(norm, '/Files/') + 6) ELSE '' END || 'tables/erp/' AS base
  FROM p
), r AS (
  SELECT substr(norm, length(base) + 1) AS rest FROM b WHERE starts_with(norm, base)
)
SELECT DISTINCT split_part(rest, '/', 1) AS table_name FROM r WHERE strpos(rest, '/') > 1
