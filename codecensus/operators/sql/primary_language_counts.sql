WITH /*language_lists*/, one_per_repo AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo_name) AS rn FROM language_lists) WHERE rn = 1
),
entries AS (
  SELECT repo_name, unnest(language_name) AS language, unnest(language_bytes) AS bytes FROM one_per_repo
),
totals AS (SELECT repo_name, language, sum(bytes) AS bytes FROM entries
           WHERE bytes IS NOT NULL AND language IS NOT NULL GROUP BY ALL),
best AS (SELECT repo_name, language FROM totals
         QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY bytes DESC, language) = 1)
SELECT language, count(*) AS repos FROM best GROUP BY language ORDER BY repos DESC, language
