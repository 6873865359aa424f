WITH /*language_lists*/,
one_per_repo AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo_name) AS rn FROM language_lists) WHERE rn = 1
),
tx AS (
  SELECT repo_name, list_distinct(list_filter(language_name, lambda x: x IS NOT NULL)) AS items
  FROM one_per_repo WHERE len(list_filter(language_name, lambda x: x IS NOT NULL)) > 0
),
n AS (SELECT count(*) AS n FROM tx),
flat AS (SELECT repo_name, unnest(items) AS item FROM tx),
items AS (SELECT item, count(*) AS s FROM flat GROUP BY item),
pairs AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*) AS support
  FROM flat a JOIN flat b ON a.repo_name = b.repo_name AND a.item <> b.item GROUP BY ALL
)
SELECT p.antecedent, p.consequent, p.support,
       p.support / ia.s AS confidence, (p.support / ia.s) / (ib.s / n.n) AS lift
FROM pairs p JOIN items ia ON ia.item = p.antecedent JOIN items ib ON ib.item = p.consequent JOIN n ON true
WHERE p.support >= 0.01 * n.n AND p.support / ia.s >= 0.3
