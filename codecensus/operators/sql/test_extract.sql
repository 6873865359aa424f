SELECT 'languages' AS table_name, least(1000, count(*)) AS rows FROM languages
UNION ALL SELECT 'licenses', least(1000, count(*)) FROM licenses
UNION ALL SELECT 'files', least(1000, count(*)) FROM files
UNION ALL SELECT 'contents', least(1000, count(*)) FROM contents
UNION ALL SELECT 'commits', least(1000, count(*)) FROM commits
