SELECT license, count(*) AS count FROM (
  SELECT nullif(lower(trim(license, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), '') AS license
  FROM licenses)
GROUP BY license ORDER BY count DESC, license ASC NULLS LAST LIMIT 5
