SELECT count(*) FILTER (WHERE contains(path, '.md') AND NOT contains(path, 'README.md')) AS repos_contains_markdown_different_from_readme
FROM files
