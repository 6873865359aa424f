SELECT count(DISTINCT repo_name) AS repos_contains_markdown_different_from_readme
FROM files WHERE contains(path, '.md') AND NOT contains(path, 'README.md')
