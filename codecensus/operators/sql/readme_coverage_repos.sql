WITH per_repo AS (SELECT repo_name, bool_or(coalesce(contains(path, 'README.md'), false)) AS r FROM files GROUP BY repo_name)
SELECT count(*) FILTER (WHERE r) AS repos_with_readme, count(*) FILTER (WHERE NOT r) AS repos_without_readme FROM per_repo
