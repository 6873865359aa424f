SELECT (length(path) - length(replace(path, '/', '')))::INTEGER AS depth, count(*) AS files
FROM files WHERE path IS NOT NULL GROUP BY 1
