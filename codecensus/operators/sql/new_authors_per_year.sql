WITH /*clean_commits*/
SELECT year(make_timestamp(first * 1000000))::INTEGER AS year, count(*) AS new_authors FROM (
  SELECT lower(trim(author_email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS author, min(date_seconds) AS first FROM clean_commits
  WHERE author_email IS NOT NULL AND date_seconds IS NOT NULL GROUP BY 1)
GROUP BY 1
