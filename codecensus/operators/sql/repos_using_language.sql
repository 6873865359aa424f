WITH /*language_lists*/
SELECT repo_name AS sample_repo_name FROM language_lists WHERE list_contains(language_name, 'Python')
