WITH markers AS (SELECT unnest(['Makefile', 'CMakeLists.txt', 'pom.xml', 'build.gradle', 'Dockerfile', 'Jenkinsfile', '.travis.yml', 'webpack.config.js', 'package.json', 'yarn.lock', 'requirements.txt', 'build.xml', 'XcodeProj', 'build.sh']) AS tool)
SELECT DISTINCT tool, repo_name FROM files JOIN markers ON contains(files.path, markers.tool)
