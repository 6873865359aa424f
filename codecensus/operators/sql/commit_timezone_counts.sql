WITH /*clean_commits*/
SELECT tz_offset, count(DISTINCT commit) AS commits FROM clean_commits GROUP BY tz_offset
