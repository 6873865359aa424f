WITH /*language_lists*/, repo_languages AS (
  SELECT DISTINCT repo_name, unnest(list_distinct(list_filter(language_name, lambda x: x IS NOT NULL))) AS language
  FROM language_lists
)
SELECT language, license, count(*) AS repos
FROM repo_languages JOIN licenses USING (repo_name) GROUP BY ALL
