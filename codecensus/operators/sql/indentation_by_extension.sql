WITH lines AS (
  SELECT sample_path, list_transform(string_split(content, chr(10)), lambda x: left(x, 1)) AS first
  FROM contents WHERE content IS NOT NULL
),
counted AS (
  SELECT string_split(sample_path, '/')[-1] AS name,
         len(list_filter(first, lambda x: x = chr(9))) - len(list_filter(first, lambda x: x = ' ')) AS more_tabs
  FROM lines
)
SELECT CASE WHEN contains(substr(name, 2), '.') THEN lower(string_split(name, '.')[-1]) END AS extension,
       count(*) AS files, count(*) FILTER (more_tabs > 0) AS tab_files, count(*) FILTER (more_tabs < 0) AS space_files
FROM counted GROUP BY 1
