WITH /*language_lists*/, repo_languages AS (
  SELECT DISTINCT repo_name, unnest(list_distinct(list_filter(language_name, lambda x: x IS NOT NULL))) AS language
  FROM language_lists
)
SELECT language, count(*) AS repos,
  count(*) FILTER (WHERE license IS NULL OR trim(license, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '') AS unlicensed_repos,
  (count(*) FILTER (WHERE license IS NULL OR trim(license, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = ''))::DOUBLE / count(*) AS share
FROM repo_languages LEFT JOIN licenses USING (repo_name) GROUP BY language
