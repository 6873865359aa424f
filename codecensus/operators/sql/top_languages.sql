WITH /*language_lists*/
SELECT language, count(*) AS count
FROM (SELECT unnest(language_name) AS language FROM language_lists)
GROUP BY language ORDER BY count DESC, language ASC NULLS LAST LIMIT 15
