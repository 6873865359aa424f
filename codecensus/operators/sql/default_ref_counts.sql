SELECT ref, count(DISTINCT repo_name) AS repos, count(*) AS files FROM files GROUP BY ref
