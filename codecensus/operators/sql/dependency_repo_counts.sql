WITH /*language_lists*/,
repos AS (SELECT DISTINCT repo_name FROM language_lists WHERE list_contains(language_name, 'Python')),
import_files AS (
  SELECT c.* FROM contents c
  WHERE c.sample_repo_name IN (SELECT repo_name FROM repos)
    AND coalesce(ends_with(c.sample_path, '.py'), false)
    AND coalesce(regexp_matches(c.content, '(import|include)[ \t\n\x0B\f\r]+([A-Za-z0-9_]+)'), false)
)
SELECT dependency, count(DISTINCT sample_repo_name) AS repos, count(*) AS files FROM (
  SELECT DISTINCT id, sample_repo_name,
         unnest(regexp_extract_all(content, '(import|include)[ \t\n\x0B\f\r]+([A-Za-z0-9_]+)', 2)) AS dependency
  FROM import_files)
GROUP BY 1
