WITH /*clean_commits*/, /*language_lists*/,
markers AS (SELECT unnest(['Makefile', 'CMakeLists.txt', 'pom.xml', 'build.gradle', 'Dockerfile', 'Jenkinsfile', '.travis.yml', 'webpack.config.js', 'package.json', 'yarn.lock', 'requirements.txt', 'build.xml', 'XcodeProj', 'build.sh']) AS tool),
uses AS (SELECT DISTINCT repo_name, unnest(list_filter(language_name, lambda x: x IS NOT NULL)) AS language FROM language_lists),
recent AS (SELECT DISTINCT unnest(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) AS repo_name FROM clean_commits WHERE date_seconds > 1606780800),
readme AS (SELECT DISTINCT repo_name FROM files WHERE contains(path, 'README.md')),
notes AS (
  SELECT a.language, 'partner' AS kind, b.language AS value FROM uses a JOIN uses b USING (repo_name) WHERE a.language <> b.language
  UNION ALL SELECT language, 'license', lower(trim(license)) FROM uses JOIN licenses USING (repo_name) WHERE trim(license) <> ''
  UNION ALL SELECT language, 'tool', tool FROM uses JOIN (SELECT DISTINCT repo_name, tool FROM files JOIN markers ON contains(path, tool)) USING (repo_name)
  UNION ALL SELECT language, 'dependency', regexp_extract(content, '(import|include)[ \t\n\x0B\f\r]+([A-Za-z0-9_]+)', 2)
  FROM contents JOIN uses ON sample_repo_name = uses.repo_name LEFT JOIN language_suffixes USING (language)
  WHERE ends_with(sample_path, coalesce(suffix, '')) AND regexp_matches(content, '(import|include)[ \t\n\x0B\f\r]+([A-Za-z0-9_]+)')
),
best AS (
  SELECT language, kind, value FROM (SELECT language, kind, value, count(*) AS n FROM notes GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY language, kind ORDER BY n DESC, value) = 1
)
SELECT language, count(*) AS repos, count(readme.repo_name) AS readme_repos, count(recent.repo_name) AS recent_repos,
       (SELECT value FROM best b WHERE b.language = uses.language AND kind = 'partner') AS top_partner,
       (SELECT value FROM best b WHERE b.language = uses.language AND kind = 'license') AS top_license,
       (SELECT value FROM best b WHERE b.language = uses.language AND kind = 'tool') AS top_build_tool,
       (SELECT value FROM best b WHERE b.language = uses.language AND kind = 'dependency') AS top_dependency
FROM uses LEFT JOIN readme USING (repo_name) LEFT JOIN recent USING (repo_name) GROUP BY language
