WITH RECURSIVE /*clean_commits*/,
/*fork_families*/,
members AS (
  SELECT DISTINCT lower(trim(author_email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS author, unnest(list_distinct(list_filter(list_transform(string_split(trim(repo_name, '[]'), ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''))) AS repo_name FROM clean_commits WHERE author_email IS NOT NULL
),
sized AS (SELECT repo_name, cluster, count(*) AS size FROM members JOIN fork_families USING (repo_name) GROUP BY ALL),
pairs AS (
  SELECT a.repo_name AS repo, b.repo_name AS related_repo, count(*) AS shared_authors
  FROM members a JOIN members b ON a.author = b.author AND a.repo_name <> b.repo_name GROUP BY ALL
),
compared AS (
  SELECT p.*, shared_authors / (s.size + t.size - shared_authors) AS similarity
  FROM pairs p JOIN sized s ON s.repo_name = p.repo JOIN sized t ON t.repo_name = p.related_repo WHERE s.cluster <> t.cluster
)
SELECT repo AS repo_name, row_number() OVER (PARTITION BY repo ORDER BY similarity DESC, shared_authors DESC, related_repo) AS rank,
       related_repo, shared_authors, similarity
FROM compared QUALIFY rank <= 5
