-- Unit chosen on the magnitude, then the exact quotient rounded half to even.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path
             ORDER BY listed_at DESC, modified_at DESC, file_size_bytes DESC NULLS LAST) AS rn
    FROM lake_files WHERE NOT is_directory) WHERE rn = 1
), u AS (
  SELECT file_path, file_size_bytes AS v, abs(file_size_bytes)::HUGEINT AS m,
         CASE WHEN abs(file_size_bytes) < 1024 THEN 0
              WHEN abs(file_size_bytes) < 1048576 THEN 1
              WHEN abs(file_size_bytes) < 1073741824 THEN 2
              WHEN abs(file_size_bytes) < 1099511627776 THEN 3
              WHEN abs(file_size_bytes) < 1125899906842624 THEN 4 ELSE 5 END AS k
  FROM cur
), q AS (
  SELECT *, (m * 100) // (1::HUGEINT << (10 * k)) AS c, (m * 100) % (1::HUGEINT << (10 * k)) AS r,
         (1::HUGEINT << (10 * k)) AS d
  FROM u
), rnd AS (
  SELECT *, c + CASE WHEN 2 * r > d OR (2 * r = d AND c % 2 = 1) THEN 1 ELSE 0 END AS cents FROM q
)
SELECT file_path, v AS file_size_bytes,
       CASE WHEN v IS NULL THEN NULL ELSE
         (CASE WHEN v < 0 THEN '-' ELSE '' END) || (cents // 100)::VARCHAR || '.' ||
         lpad((cents % 100)::VARCHAR, 2, '0') || ' ' ||
         (['B', 'KB', 'MB', 'GB', 'TB', 'PB'])[k + 1] END AS file_size_friendly
FROM rnd
