WITH /*language_lists*/, repo_languages AS (
  SELECT DISTINCT repo_name, unnest(list_distinct(list_filter(language_name, lambda x: x IS NOT NULL))) AS language
  FROM language_lists
)
SELECT a.language AS language_a, b.language AS language_b, count(*) AS repos
FROM repo_languages a JOIN repo_languages b ON a.repo_name = b.repo_name AND a.language < b.language
GROUP BY ALL
