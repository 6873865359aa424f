WITH /*clean_commits*/, /*language_lists*/,
markers AS (SELECT unnest(['Makefile', 'CMakeLists.txt', 'pom.xml', 'build.gradle', 'Dockerfile', 'Jenkinsfile', '.travis.yml', 'webpack.config.js', 'package.json', 'yarn.lock', 'requirements.txt', 'build.xml', 'XcodeProj', 'build.sh']) AS tool),
sized AS (
  SELECT repo_name, language, sum(bytes) AS bytes FROM (
    SELECT repo_name, unnest(language_name) AS language, unnest(language_bytes) AS bytes
    FROM (SELECT * FROM language_lists QUALIFY row_number() OVER (PARTITION BY repo_name) = 1))
  WHERE bytes IS NOT NULL AND language IS NOT NULL GROUP BY ALL
),
main AS (SELECT repo_name, language FROM sized QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY bytes DESC, language) = 1),
listed AS (
  SELECT repo_name, count(DISTINCT CASE WHEN path IS NOT NULL THEN [ref, path] END) AS files, bool_or(coalesce(contains(path, 'README.md'), false)) AS has_readme
  FROM files GROUP BY repo_name
),
tools AS (SELECT repo_name, list_sort(list(DISTINCT tool)) AS build_tools FROM files JOIN markers ON contains(path, tool) GROUP BY repo_name),
sampled AS (SELECT sample_repo_name AS repo_name, count(*) AS sampled_files FROM contents GROUP BY 1),
history AS (
  SELECT repo_name, count(DISTINCT commit) AS commits, count(DISTINCT author) AS authors, max(date_seconds) AS last_commit
  FROM (SELECT unnest(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) AS repo_name, commit,
               lower(trim(author_email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS author, date_seconds FROM clean_commits)
  GROUP BY repo_name
),
names AS (
  SELECT repo_name FROM languages UNION SELECT repo_name FROM licenses UNION SELECT repo_name FROM files
  UNION SELECT repo_name FROM sampled UNION SELECT repo_name FROM history
)
SELECT repo_name, language, license, files, has_readme,
       CASE WHEN files IS NOT NULL THEN coalesce(build_tools, []::VARCHAR[]) END AS build_tools, sampled_files, commits, authors, last_commit
FROM names LEFT JOIN main USING (repo_name) LEFT JOIN licenses USING (repo_name) LEFT JOIN listed USING (repo_name)
LEFT JOIN tools USING (repo_name) LEFT JOIN sampled USING (repo_name) LEFT JOIN history USING (repo_name)
