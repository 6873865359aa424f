SELECT mode,
       CASE mode WHEN 33188 THEN 'file' WHEN 33261 THEN 'executable' WHEN 40960 THEN 'symlink'
                 WHEN 57344 THEN 'submodule' ELSE 'other' END AS kind,
       count(*) AS files, count(DISTINCT repo_name) AS repos
FROM files GROUP BY mode
