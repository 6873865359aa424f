SELECT license, count(*) AS count FROM licenses GROUP BY license
ORDER BY count DESC, license ASC NULLS LAST LIMIT 5
