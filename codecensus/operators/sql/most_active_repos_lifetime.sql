WITH /*clean_commits*/
SELECT repo_name, count(date_seconds) AS count FROM clean_commits GROUP BY repo_name
HAVING max(date_seconds) > 1606780800 ORDER BY count DESC, repo_name LIMIT 25
