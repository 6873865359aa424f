-- Repositories linked by shared commits, over any number of steps.
commit_repos AS (
  SELECT DISTINCT commit, unnest(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) AS repo FROM commits
),
links AS (
  SELECT DISTINCT a.repo AS src, b.repo AS dst FROM commit_repos a JOIN commit_repos b ON a.commit = b.commit AND a.repo <> b.repo
),
reach(node, label) AS (
  SELECT DISTINCT repo, repo FROM commit_repos
  UNION
  SELECT l.dst, r.label FROM reach r JOIN links l ON l.src = r.node
),
fork_families AS (SELECT node AS repo_name, min(label) AS cluster FROM reach GROUP BY node)
