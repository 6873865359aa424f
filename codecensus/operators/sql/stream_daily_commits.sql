WITH /*clean_commits*/
SELECT CAST(make_timestamp(date_seconds * 1000000) AS DATE) AS day, count(DISTINCT commit) AS commits
FROM clean_commits WHERE date_seconds IS NOT NULL GROUP BY 1
