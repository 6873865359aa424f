WITH /*clean_commits*/
SELECT strftime(make_timestamp(date_seconds * 1000000), '%Y-%m') AS month,
       count(DISTINCT repo) AS repos, count(DISTINCT commit) AS commits
FROM (SELECT date_seconds, commit, unnest(CASE WHEN len(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) = 0 THEN [NULL] ELSE list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> '')) END) AS repo
      FROM clean_commits WHERE date_seconds IS NOT NULL)
GROUP BY 1
