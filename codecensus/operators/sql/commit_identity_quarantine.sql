WITH /*clean_commits*/
SELECT commit, 'author' AS role,
       CASE WHEN author IS NULL THEN 'null' WHEN NOT json_valid(author) THEN 'malformed' ELSE 'incomplete' END AS reason
FROM commit_checked WHERE NOT author_ok
UNION ALL
SELECT commit, 'committer' AS role,
       CASE WHEN committer IS NULL THEN 'null' WHEN NOT json_valid(committer) THEN 'malformed' ELSE 'incomplete' END AS reason
FROM commit_checked WHERE NOT committer_ok
