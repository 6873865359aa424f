SELECT commit, list_sort(list_distinct(flatten(list(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> '')))))) AS repo_names, count(*) AS rows
FROM commits GROUP BY commit
