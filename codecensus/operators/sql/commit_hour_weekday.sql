WITH /*clean_commits*/
SELECT isodow(make_timestamp((date_seconds + 60 * coalesce(tz_offset, 0)) * 1000000))::INTEGER AS weekday,
       hour(make_timestamp((date_seconds + 60 * coalesce(tz_offset, 0)) * 1000000))::INTEGER AS hour,
       count(DISTINCT commit) AS commits
FROM clean_commits WHERE date_seconds IS NOT NULL GROUP BY 1, 2
