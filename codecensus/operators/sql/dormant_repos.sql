WITH /*clean_commits*/
SELECT repo_name, max(date_seconds) AS last_commit, count(DISTINCT commit) AS commits
FROM (SELECT unnest(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) AS repo_name, commit, date_seconds FROM clean_commits WHERE date_seconds IS NOT NULL)
GROUP BY repo_name HAVING max(date_seconds) <= 1606780800
