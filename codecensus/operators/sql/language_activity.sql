WITH /*clean_commits*/, /*language_lists*/, repo_languages AS (
  SELECT DISTINCT repo_name, unnest(list_distinct(list_filter(language_name, lambda x: x IS NOT NULL))) AS language
  FROM language_lists
),
recent AS (SELECT commit, unnest(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) AS repo_name FROM clean_commits WHERE date_seconds > 1606780800)
SELECT language, count(DISTINCT commit) AS commits, count(DISTINCT repo_name) AS repos
FROM recent JOIN repo_languages USING (repo_name) GROUP BY language
