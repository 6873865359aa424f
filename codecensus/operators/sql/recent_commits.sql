WITH /*clean_commits*/
SELECT commit, repo_name, date_seconds FROM clean_commits WHERE date_seconds > 1606780800
