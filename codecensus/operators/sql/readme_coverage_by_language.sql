WITH /*language_lists*/, repo_languages AS (
  SELECT DISTINCT repo_name, unnest(list_distinct(list_filter(language_name, lambda x: x IS NOT NULL))) AS language
  FROM language_lists
),
per_repo AS (SELECT repo_name, bool_or(coalesce(contains(path, 'README.md'), false)) AS r FROM files GROUP BY repo_name)
SELECT language, count(*) FILTER (WHERE r) AS repos_with_readme, count(*) FILTER (WHERE NOT r) AS repos_without_readme
FROM repo_languages JOIN per_repo USING (repo_name) GROUP BY language
