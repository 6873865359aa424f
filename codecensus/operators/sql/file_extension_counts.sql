SELECT CASE WHEN strpos(substr(regexp_extract(path, '[^/]*$'), 2), '.') > 0 THEN lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) END AS extension, count(*) AS files, count(DISTINCT repo_name) AS repos
FROM files WHERE path IS NOT NULL GROUP BY 1
