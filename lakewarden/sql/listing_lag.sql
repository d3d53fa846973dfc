WITH r AS (
  SELECT DISTINCT * FROM lake_files WHERE NOT is_directory
), n AS (
  SELECT *, replace(file_path, '\', '/') AS np FROM r
), s AS (
  SELECT *, string_split(substr(np, strpos(np, '/Files/') + 7), '/') AS segs,
         trunc(date_diff('microsecond', modified_at, listed_at) / 1000000.0)::BIGINT AS lag FROM n
)
SELECT CASE WHEN len(segs) >= 2 THEN segs[1] END AS area, CASE WHEN len(segs) >= 3 THEN segs[2] END AS source,
       count(*) AS listings, max(lag) AS max_lag_sec, count(*) FILTER (WHERE lag < 0) AS negative,
       count(*) FILTER (WHERE lag > 604800) AS over_7_days
FROM s GROUP BY 1, 2
