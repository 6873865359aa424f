WITH /*clean_commits*/
SELECT author_email, count(DISTINCT commit) AS commits, count(DISTINCT repo) AS repos FROM (
  SELECT lower(trim(author_email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS author_email, commit, unnest(CASE WHEN len(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) = 0 THEN [NULL] ELSE list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> '')) END) AS repo
  FROM clean_commits WHERE author_email IS NOT NULL)
GROUP BY 1 ORDER BY commits DESC, author_email LIMIT 25
