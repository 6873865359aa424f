WITH /*clean_commits*/, /*language_lists*/,
repo_languages AS (
  SELECT DISTINCT repo_name, unnest(list_distinct(list_filter(language_name, lambda x: x IS NOT NULL))) AS language
  FROM language_lists
),
firsts AS (
  SELECT repo_name, min(date_seconds) AS first
  FROM (SELECT unnest(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) AS repo_name, date_seconds FROM clean_commits)
  GROUP BY repo_name HAVING min(date_seconds) IS NOT NULL
)
SELECT year(make_timestamp(first * 1000000))::INTEGER AS year, language, count(*) AS repos
FROM firsts JOIN repo_languages USING (repo_name) GROUP BY ALL
