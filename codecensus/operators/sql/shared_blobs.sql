SELECT id, count(DISTINCT repo_name) AS repos, count(*) AS files FROM files GROUP BY id
HAVING count(DISTINCT repo_name) >= 2
