WITH /*clean_commits*/
SELECT repo_name, count(DISTINCT commit) AS commits, count(DISTINCT author) AS authors,
       min(date_seconds) AS first_commit, max(date_seconds) AS last_commit
FROM (SELECT unnest(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) AS repo_name, commit, lower(trim(author_email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS author, date_seconds FROM clean_commits)
GROUP BY repo_name
