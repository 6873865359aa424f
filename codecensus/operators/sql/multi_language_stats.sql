WITH /*language_lists*/
SELECT count(*) FILTER (WHERE len(language_name) > 1) AS total_multi_language_repos,
       avg(len(language_name))::DOUBLE AS avg_languages_per_repo
FROM language_lists
