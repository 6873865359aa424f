SELECT 'languages' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(trim(repo_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true))) AS rows_written, count(*) FILTER (WHERE coalesce(trim(repo_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true)) AS rows_quarantined FROM languages
UNION ALL SELECT 'licenses' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(trim(repo_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true))) AS rows_written, count(*) FILTER (WHERE coalesce(trim(repo_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true)) AS rows_quarantined FROM licenses
UNION ALL SELECT 'files' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(trim(repo_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true) OR coalesce(trim(ref, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true) OR coalesce(trim(path, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true))) AS rows_written, count(*) FILTER (WHERE coalesce(trim(repo_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true) OR coalesce(trim(ref, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true) OR coalesce(trim(path, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true)) AS rows_quarantined FROM files
UNION ALL SELECT 'contents' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(trim(id, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true) OR coalesce(trim(sample_repo_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true) OR NOT coalesce(regexp_full_match(id, '[0-9a-f]{40}'), false))) AS rows_written, count(*) FILTER (WHERE coalesce(trim(id, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true) OR coalesce(trim(sample_repo_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true) OR NOT coalesce(regexp_full_match(id, '[0-9a-f]{40}'), false)) AS rows_quarantined FROM contents
UNION ALL SELECT 'commits' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(trim(commit, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true) OR coalesce(trim(repo_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true) OR NOT coalesce(regexp_full_match(commit, '[0-9a-f]{40}'), false))) AS rows_written, count(*) FILTER (WHERE coalesce(trim(commit, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true) OR coalesce(trim(repo_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true) OR NOT coalesce(regexp_full_match(commit, '[0-9a-f]{40}'), false)) AS rows_quarantined FROM commits
