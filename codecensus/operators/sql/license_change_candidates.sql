WITH words AS (
  SELECT DISTINCT content, list_distinct(list_transform(regexp_extract_all(content, '[A-Za-z0-9]+'), lambda x: lower(x))) AS w
  FROM license_files
),
texts AS (
  SELECT DISTINCT lower(trim(license)) AS license, list_distinct(list_transform(regexp_extract_all(text, '[A-Za-z0-9]+'), lambda x: lower(x))) AS w
  FROM license_texts
),
pairs AS (
  SELECT content, license, len(list_intersect(words.w, texts.w)) AS shared, len(words.w) + len(texts.w) AS sizes
  FROM words, texts WHERE len(words.w) > 0
),
best AS (
  SELECT content, license FROM pairs WHERE shared * 20 >= sizes * 9
  QUALIFY row_number() OVER (PARTITION BY content ORDER BY 2.0 * shared / sizes DESC, license) = 1
),
found AS (
  SELECT sample_repo_name AS repo_name, list_sort(list(DISTINCT license)) AS text_licenses
  FROM license_files JOIN best USING (content) GROUP BY 1
)
SELECT repo_name, lower(trim(l.license)) AS recorded_license, text_licenses
FROM licenses l JOIN found USING (repo_name)
WHERE trim(l.license) <> '' AND NOT list_contains(text_licenses, lower(trim(l.license)))
