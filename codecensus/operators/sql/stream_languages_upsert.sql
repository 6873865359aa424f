WITH /*language_lists*/
SELECT DISTINCT ON (repo_name) repo_name, language_name, language_bytes FROM language_lists
