WITH /*clean_commits*/
SELECT * FROM clean_commits
