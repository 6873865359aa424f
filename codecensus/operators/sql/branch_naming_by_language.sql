WITH /*language_lists*/, repo_languages AS (
  SELECT DISTINCT repo_name, unnest(list_distinct(list_filter(language_name, lambda x: x IS NOT NULL))) AS language
  FROM language_lists
),
per_repo AS (SELECT repo_name, bool_or(ref = 'refs/heads/main') AS m, bool_or(ref = 'refs/heads/master') AS ms FROM files GROUP BY repo_name)
SELECT language, count(*) AS repos, count(*) FILTER (WHERE m) AS main, count(*) FILTER (WHERE ms) AS master
FROM repo_languages JOIN per_repo USING (repo_name) GROUP BY language
