SELECT file_path, count(*) AS listings, count(DISTINCT (file_size_bytes, modified_at)) AS versions,
       count(DISTINCT (file_size_bytes, modified_at)) > 1 AS changed, min(listed_at) AS first_listed, max(listed_at) AS last_listed
FROM lake_files WHERE NOT is_directory GROUP BY file_path HAVING count(*) > 1
