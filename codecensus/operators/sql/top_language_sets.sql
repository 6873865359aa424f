WITH /*language_lists*/, one_per_repo AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo_name) AS rn FROM language_lists) WHERE rn = 1
)
SELECT languages, count(*) AS repos FROM (
  SELECT list_sort(list_distinct(list_filter(language_name, lambda x: x IS NOT NULL))) AS languages FROM one_per_repo)
WHERE len(languages) >= 2 GROUP BY languages ORDER BY repos DESC, languages LIMIT 25
