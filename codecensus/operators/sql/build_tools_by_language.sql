WITH /*language_lists*/, repo_languages AS (
  SELECT DISTINCT repo_name, unnest(list_distinct(list_filter(language_name, lambda x: x IS NOT NULL))) AS language
  FROM language_lists
),
markers AS (SELECT unnest(['Makefile', 'CMakeLists.txt', 'pom.xml', 'build.gradle', 'Dockerfile', 'Jenkinsfile', '.travis.yml', 'webpack.config.js', 'package.json', 'yarn.lock', 'requirements.txt', 'build.xml', 'XcodeProj', 'build.sh']) AS tool),
pairs AS (SELECT DISTINCT tool, repo_name FROM files JOIN markers ON contains(files.path, markers.tool))
SELECT language, tool, count(*) AS repos FROM pairs JOIN repo_languages USING (repo_name) GROUP BY ALL
