WITH /*clean_commits*/
SELECT repo_name, count(*) AS count FROM clean_commits WHERE date_seconds > 1606780800
GROUP BY repo_name ORDER BY count DESC, repo_name LIMIT 25
