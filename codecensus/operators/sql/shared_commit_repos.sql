WITH per_row AS (SELECT commit, unnest(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) AS repo FROM commits),
names AS (SELECT DISTINCT commit, repo FROM per_row)
SELECT a.repo AS repo_a, b.repo AS repo_b, count(DISTINCT a.commit) AS commits
FROM names a JOIN names b ON a.commit = b.commit AND a.repo < b.repo GROUP BY ALL
