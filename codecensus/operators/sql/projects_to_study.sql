WITH RECURSIVE /*language_lists*/,
/*clean_commits*/,
/*fork_families*/,
totals AS (
  SELECT repo_name, language, sum(bytes) AS bytes
  FROM (SELECT repo_name, unnest(language_name) AS language, unnest(language_bytes) AS bytes
        FROM (SELECT * FROM language_lists QUALIFY row_number() OVER (PARTITION BY repo_name) = 1))
  WHERE bytes IS NOT NULL AND language IS NOT NULL GROUP BY ALL
),
main_language AS (SELECT repo_name, language FROM totals QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY bytes DESC, language) = 1),
history AS (
  SELECT repo_name, count(DISTINCT author) AS authors, count(DISTINCT commit) AS commits, max(date_seconds) AS last_commit
  FROM (SELECT unnest(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) AS repo_name, commit, lower(trim(author_email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS author, date_seconds FROM clean_commits)
  GROUP BY repo_name HAVING bool_or(date_seconds > 1669852800 - 730 * 86400)
),
candidates AS (
  SELECT * FROM main_language JOIN history USING (repo_name) JOIN fork_families USING (repo_name)
  WHERE repo_name IN (SELECT repo_name FROM files WHERE contains(path, 'README.md'))
),
originals AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY language, cluster ORDER BY authors DESC, commits DESC, repo_name) = 1
),
placed AS (SELECT *, row_number() OVER (PARTITION BY language ORDER BY authors DESC, commits DESC, repo_name) AS rank FROM originals)
SELECT language, rank, repo_name, license, authors, commits, last_commit
FROM placed LEFT JOIN (SELECT DISTINCT repo_name, license FROM licenses) USING (repo_name) WHERE rank <= 10
