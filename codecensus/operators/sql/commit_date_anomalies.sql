WITH /*clean_commits*/
SELECT DISTINCT commit, reason FROM (
  SELECT commit, 'missing_author_date' AS reason FROM clean_commits WHERE date_seconds IS NULL
  UNION ALL SELECT commit, 'before_2005' FROM clean_commits WHERE date_seconds < 1104537600
  UNION ALL SELECT commit, 'after_as_of' FROM clean_commits WHERE date_seconds > 1669852800
  UNION ALL SELECT commit, 'committer_before_author' FROM clean_commits WHERE committer_date_seconds < date_seconds)
