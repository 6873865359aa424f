WITH folders AS (SELECT unnest(['node_modules', 'vendor', 'third_party']) AS folder),
dirs AS (SELECT repo_name, string_split(path, '/') AS parts FROM files WHERE path IS NOT NULL),
hits AS (SELECT DISTINCT folder, repo_name FROM dirs JOIN folders ON list_contains(parts[1:len(parts) - 1], folder))
SELECT f.folder, count(h.repo_name) AS repos FROM folders f LEFT JOIN hits h USING (folder) GROUP BY f.folder
