WITH /*clean_commits*/,
pairs AS (
  SELECT DISTINCT repo_name, author, commit FROM (
    SELECT unnest(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) AS repo_name,
           lower(trim(author_email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS author, commit FROM clean_commits)
  WHERE author IS NOT NULL
),
each AS (SELECT repo_name, author, count(*) AS n FROM pairs GROUP BY ALL),
placed AS (
  SELECT repo_name, row_number() OVER busiest AS place, sum(n) OVER busiest AS done,
         sum(n) OVER (PARTITION BY repo_name) AS commits, count(*) OVER (PARTITION BY repo_name) AS authors
  FROM each WINDOW busiest AS (PARTITION BY repo_name ORDER BY n DESC, author ROWS UNBOUNDED PRECEDING)
)
SELECT repo_name, CAST(any_value(commits) AS BIGINT) AS commits, any_value(authors) AS authors, min(place) AS bus_factor
FROM placed WHERE 2 * done >= commits GROUP BY repo_name
