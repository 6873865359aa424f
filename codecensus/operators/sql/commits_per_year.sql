WITH /*clean_commits*/
SELECT year(make_timestamp(date_seconds * 1000000))::INTEGER AS year, count(DISTINCT commit) AS commits FROM clean_commits
WHERE date_seconds IS NOT NULL GROUP BY 1
