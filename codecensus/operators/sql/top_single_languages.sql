WITH /*language_lists*/
SELECT language_name[1] AS language_name, count(*) AS count
FROM language_lists WHERE len(language_name) = 1
GROUP BY 1 ORDER BY count DESC, language_name ASC NULLS LAST LIMIT 5
