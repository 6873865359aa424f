WITH markers AS (SELECT unnest(['Makefile', 'CMakeLists.txt', 'pom.xml', 'build.gradle', 'Dockerfile', 'Jenkinsfile', '.travis.yml', 'webpack.config.js', 'package.json', 'yarn.lock', 'requirements.txt', 'build.xml', 'XcodeProj', 'build.sh']) AS tool),
base AS (
  SELECT repo_name, count(DISTINCT CASE WHEN path IS NOT NULL THEN [ref, path] END) AS files,
         count(DISTINCT ref) AS refs, bool_or(coalesce(contains(path, 'README.md'), false)) AS has_readme
  FROM files GROUP BY repo_name
),
tools AS (SELECT repo_name, list_sort(list(DISTINCT tool)) AS build_tools
          FROM files JOIN markers ON contains(files.path, markers.tool) GROUP BY repo_name)
SELECT repo_name, files, refs, has_readme, coalesce(build_tools, []::VARCHAR[]) AS build_tools
FROM base LEFT JOIN tools USING (repo_name)
