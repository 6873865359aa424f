WITH /*language_lists*/,
chosen AS (
  SELECT * FROM (VALUES ('C', '.c'), ('C++', '.cpp'), ('C#', '.cs'), ('Java', '.java'), ('JavaScript', '.js'),
                        ('Perl', '.pl'), ('PHP', '.php'), ('Python', '.py'), ('Ruby', '.rb'), ('Shell', '.sh'))
         AS t(language, suffix)
),
pairs AS (
  SELECT DISTINCT l.repo_name, c.language, c.suffix
  FROM language_lists l JOIN chosen c ON list_contains(l.language_name, c.language)
),
matched AS (
  SELECT p.language, regexp_extract(b.content, '(import|include)[ \t\n\x0B\f\r]+([A-Za-z0-9_]+)', 2) AS dependency
  FROM contents b JOIN pairs p ON b.sample_repo_name = p.repo_name
  WHERE ends_with(b.sample_path, p.suffix) AND regexp_matches(b.content, '(import|include)[ \t\n\x0B\f\r]+([A-Za-z0-9_]+)')
),
counted AS (SELECT language, dependency, count(*) AS count FROM matched GROUP BY ALL)
SELECT language, rank::INTEGER AS rank, dependency, count FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY count DESC, dependency) AS rank FROM counted)
WHERE rank <= 5
