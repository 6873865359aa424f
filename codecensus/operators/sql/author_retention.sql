WITH /*clean_commits*/,
active AS (
  SELECT DISTINCT lower(trim(author_email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS author, CAST(year(make_timestamp(date_seconds * 1000000)) AS INT) AS year
  FROM clean_commits WHERE date_seconds BETWEEN 1104537600 AND 1669852800 AND author_email IS NOT NULL
),
cohorts AS (SELECT *, min(year) OVER (PARTITION BY author) AS first_year FROM active),
counted AS (SELECT first_year, year - first_year AS years_later, count(*) AS authors FROM cohorts GROUP BY ALL)
SELECT *, authors / max(authors) FILTER (years_later = 0) OVER (PARTITION BY first_year) AS share FROM counted
