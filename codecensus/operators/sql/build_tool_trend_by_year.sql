WITH /*clean_commits*/,
markers AS (SELECT unnest(['Makefile', 'CMakeLists.txt', 'pom.xml', 'build.gradle', 'Dockerfile', 'Jenkinsfile', '.travis.yml', 'webpack.config.js', 'package.json', 'yarn.lock', 'requirements.txt', 'build.xml', 'XcodeProj', 'build.sh']) AS tool),
pairs AS (SELECT DISTINCT tool, repo_name FROM files JOIN markers ON contains(files.path, markers.tool)),
firsts AS (
  SELECT repo_name, min(date_seconds) AS first
  FROM (SELECT unnest(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) AS repo_name, date_seconds FROM clean_commits)
  GROUP BY repo_name HAVING min(date_seconds) IS NOT NULL
)
SELECT year(make_timestamp(first * 1000000))::INTEGER AS year, tool, count(*) AS repos
FROM pairs JOIN firsts USING (repo_name) GROUP BY ALL
