WITH /*language_lists*/,
found AS (
  SELECT language, repo_name, count(*) AS files
  FROM files JOIN language_suffixes ON ends_with(path, suffix) GROUP BY ALL
),
declared AS (SELECT DISTINCT repo_name, unnest(language_name) AS language FROM language_lists)
SELECT l.language, l.suffix,
       (SELECT coalesce(CAST(sum(files) AS BIGINT), 0) FROM found f WHERE f.language = l.language) AS files,
       (SELECT count(*) FROM found f WHERE f.language = l.language) AS file_repos,
       (SELECT count(*) FROM declared d WHERE d.language = l.language) AS declared_repos,
       (SELECT count(*) FROM declared d JOIN found f USING (language, repo_name) WHERE d.language = l.language) AS both_repos
FROM language_suffixes l
