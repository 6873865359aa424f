SELECT count(*) FILTER (WHERE coalesce(contains(path, 'README.md'), false)) AS repos_with_readme,
       count(*) FILTER (WHERE NOT coalesce(contains(path, 'README.md'), false)) AS repos_without_readme
FROM files
