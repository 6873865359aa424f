WITH /*clean_commits*/
SELECT CASE WHEN starts_with(subject, 'Merge ') THEN 'merge'
            WHEN regexp_matches(subject, '^[A-Za-z]+(\([^)]*\))?!?:[ \t\n\x0B\f\r]')
              THEN lower(regexp_extract(subject, '^([A-Za-z]+)', 1))
            ELSE 'other' END AS type,
       count(DISTINCT commit) AS commits
FROM clean_commits GROUP BY 1
