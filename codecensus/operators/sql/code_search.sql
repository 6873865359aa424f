WITH bodies AS (
  SELECT id, sample_repo_name, sample_path, list_transform(regexp_extract_all(content, '[A-Za-z0-9]+'), lambda w: lower(w)) AS words
  FROM contents WHERE content IS NOT NULL
),
totals AS (SELECT count(*) AS files, avg(len(words)) AS mean FROM bodies),
hits AS (
  SELECT id, len(words) AS length, q.word, len(list_filter(words, lambda w: w = q.word)) AS times
  FROM bodies, (VALUES ('json'), ('cache')) q(word) WHERE list_contains(words, q.word)
),
holding AS (SELECT word, count(*) AS n FROM hits GROUP BY word),
scored AS (
  SELECT id, sum(ln(1 + (files - n + 0.5) / (n + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / mean)) AS score
  FROM hits JOIN holding USING (word), totals GROUP BY id
)
SELECT row_number() OVER (ORDER BY round(score, 12) DESC, id) AS rank, id, sample_repo_name, sample_path, score
FROM scored JOIN bodies USING (id) QUALIFY rank <= 20
