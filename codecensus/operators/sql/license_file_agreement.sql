WITH per_repo AS (
  SELECT repo_name, coalesce(bool_or(regexp_matches(lower(regexp_extract(path, '[^/]*$')), '^(license|licence|copying)')), false) AS license_file
  FROM files GROUP BY repo_name
)
SELECT coalesce(trim(license, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) <> '', false) AS license_known,
       license_file, count(*) AS repos
FROM per_repo JOIN licenses USING (repo_name) GROUP BY ALL
