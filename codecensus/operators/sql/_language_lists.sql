-- Decode language record text: a Python literal or JSON object whose key
-- "language" holds entries with a name and bytes, in that order.
language_checked AS (
  SELECT repo_name, language AS t,
    coalesce(regexp_full_match(language,
      '\{\s*(?:[''"]language[''"]\s*:\s*(?:\[\s*(?:\{\s*[''"]name[''"]\s*:\s*(?:''[^'']*''|"[^"]*")\s*,\s*[''"]bytes[''"]\s*:\s*(?:-?[0-9]+(?:\.[0-9]+)?|''-?[0-9]+''|"-?[0-9]+"|None|null)\s*\}(?:\s*,\s*\{\s*[''"]name[''"]\s*:\s*(?:''[^'']*''|"[^"]*")\s*,\s*[''"]bytes[''"]\s*:\s*(?:-?[0-9]+(?:\.[0-9]+)?|''-?[0-9]+''|"-?[0-9]+"|None|null)\s*\})*)?\s*\]|None|null)\s*)?\}'),
      false) AS readable
  FROM languages
),
language_lists AS (
  SELECT repo_name,
    CASE WHEN readable THEN list_transform(
      regexp_extract_all(t, '[''"]name[''"]\s*:\s*(''[^'']*''|"[^"]*")', 1), lambda x: x[2:-2]) END AS language_name,
    CASE WHEN readable THEN list_transform(
      regexp_extract_all(t, '[''"]bytes[''"]\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1),
      lambda x: CASE WHEN regexp_full_match(trim(x, '''"'), '-?[0-9]+(\.0+)?')
                     THEN CAST(split_part(trim(x, '''"'), '.', 1) AS BIGINT) END) END AS language_bytes
  FROM language_checked
)
