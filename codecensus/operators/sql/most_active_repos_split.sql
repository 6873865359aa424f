WITH /*clean_commits*/
SELECT repo_name, count(*) AS count FROM (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) AS repo_name FROM clean_commits WHERE date_seconds > 1606780800)
GROUP BY repo_name ORDER BY count DESC, repo_name LIMIT 25
