WITH /*language_lists*/, /*clean_commits*/,
entries AS (SELECT unnest(language_name) AS language FROM language_lists),
python_repos AS (SELECT DISTINCT repo_name FROM language_lists WHERE list_contains(language_name, 'Python')),
python_deps AS (
  SELECT DISTINCT regexp_extract(content, '(import|include)[ \t\n\x0B\f\r]+([A-Za-z0-9_]+)', 2) AS dependency FROM contents
  WHERE sample_repo_name IN (SELECT repo_name FROM python_repos)
    AND ends_with(sample_path, '.py') AND regexp_matches(content, '(import|include)[ \t\n\x0B\f\r]+([A-Za-z0-9_]+)')
)
SELECT 'top_15_languages' AS report, least(15, (SELECT count(DISTINCT language) + max(CASE WHEN language IS NULL THEN 1 ELSE 0 END) FROM entries)) AS rows
UNION ALL SELECT 'top_5_single_languages', least(5, (SELECT count(DISTINCT language_name[1]) FROM language_lists WHERE len(language_name) = 1))
UNION ALL SELECT 'mul_lang_stats', 1
UNION ALL SELECT 'mul_lang_combinations_C', least(25, (SELECT count(DISTINCT language_name) FROM language_lists
                                                      WHERE len(language_name) > 1 AND list_contains(language_name, 'C')))
UNION ALL SELECT 'top_5_licenses', least(5, (SELECT count(*) FROM (SELECT DISTINCT license FROM licenses)))
UNION ALL SELECT 'main_vs_master', 1
UNION ALL SELECT 'repos_readme', 1
UNION ALL SELECT 'repos_with_markdown', 1
UNION ALL SELECT 'top_build_tools_used', 14
UNION ALL SELECT 'most_active_repos', least(25, (SELECT count(DISTINCT repo_name) FROM clean_commits WHERE date_seconds > 1606780800))
UNION ALL SELECT 'top_5_dependencies_Python', least(5, (SELECT count(*) FROM python_deps))
