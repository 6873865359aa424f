WITH /*language_lists*/
SELECT repo_name, language_name, language_bytes FROM language_lists
