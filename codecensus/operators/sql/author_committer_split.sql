WITH /*clean_commits*/,
cat AS (SELECT commit, CASE WHEN lower(trim(author_email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) IS NOT NULL AND lower(trim(committer_email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) IS NOT NULL
                            THEN CASE WHEN lower(trim(author_email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = lower(trim(committer_email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) THEN 'same' ELSE 'different' END
                            ELSE 'unknown' END AS c FROM clean_commits)
SELECT count(DISTINCT commit) AS commits,
       count(DISTINCT commit) FILTER (WHERE c = 'same') AS same_person,
       count(DISTINCT commit) FILTER (WHERE c = 'different') AS different_person,
       count(DISTINCT commit) FILTER (WHERE c = 'unknown') AS unknown
FROM cat
