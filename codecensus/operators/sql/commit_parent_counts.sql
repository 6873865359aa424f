WITH parents AS (
  SELECT commit, unnest(CASE WHEN len(p) = 0 THEN [NULL] ELSE p END) AS parent FROM (
    SELECT commit, list_distinct(list_filter(list_transform(string_split(trim(parent, '[]'), ','),
             lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> '')) AS p
    FROM commits)
),
per_commit AS (SELECT commit, count(DISTINCT parent) AS n FROM parents GROUP BY commit)
SELECT CASE WHEN n = 0 THEN 'root' WHEN n = 1 THEN 'single' WHEN n = 2 THEN 'merge' ELSE 'octopus' END AS kind,
       count(*) AS commits
FROM per_commit GROUP BY 1
