WITH /*language_lists*/, one_per_repo AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo_name) AS rn FROM language_lists) WHERE rn = 1
),
entries AS (
  SELECT repo_name, unnest(language_name) AS language, unnest(language_bytes) AS bytes FROM one_per_repo
),
per_repo AS (SELECT repo_name, language, sum(coalesce(bytes, 0)) AS bytes FROM entries WHERE language IS NOT NULL GROUP BY ALL)
SELECT language, sum(bytes)::BIGINT AS total_bytes, count(*) AS repos FROM per_repo GROUP BY language
ORDER BY total_bytes DESC, language
