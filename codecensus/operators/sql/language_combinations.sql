WITH /*language_lists*/
SELECT language_name, count(*) AS count FROM language_lists
WHERE len(language_name) > 1 AND list_contains(language_name, 'C')
GROUP BY language_name ORDER BY count DESC, language_name ASC LIMIT 25
