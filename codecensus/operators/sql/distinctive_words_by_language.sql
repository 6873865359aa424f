WITH bodies AS (
  SELECT id, sample_path, list_filter(list_distinct(regexp_extract_all(content, '[A-Za-z0-9_]+')), lambda w: NOT regexp_matches(w, '^[0-9]')) AS words
  FROM contents WHERE content IS NOT NULL
),
owned AS (SELECT language, id, words FROM bodies JOIN language_suffixes ON ends_with(sample_path, suffix)),
sizes AS (SELECT language, count(*) AS files, (SELECT count(*) FROM bodies) - count(*) AS others FROM owned GROUP BY language),
inside AS (SELECT language, word, count(*) AS n FROM (SELECT language, unnest(words) AS word FROM owned) GROUP BY ALL),
everywhere AS (SELECT word, count(*) AS total FROM (SELECT unnest(words) AS word FROM bodies) GROUP BY word),
compared AS (
  SELECT *, n * greatest(others, 1) - (total - n) * files AS lead FROM inside JOIN everywhere USING (word) JOIN sizes USING (language)
)
SELECT language, row_number() OVER (PARTITION BY language ORDER BY lead DESC, word) AS rank, word,
       n / files AS share, (total - n) / greatest(others, 1) AS other_share
FROM compared WHERE lead > 0 QUALIFY rank <= 10
