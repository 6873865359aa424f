WITH per_repo AS (
  SELECT repo_name, bool_or(ref = 'refs/heads/main') AS m, bool_or(ref = 'refs/heads/master') AS ms
  FROM files WHERE ref IN ('refs/heads/main', 'refs/heads/master') GROUP BY repo_name
)
SELECT count(*) FILTER (WHERE m) AS main, count(*) FILTER (WHERE ms) AS master FROM per_repo
