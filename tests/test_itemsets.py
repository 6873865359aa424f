"""Frequent language sets and rules against a brute-force count in Python."""

from __future__ import annotations

from itertools import combinations

from codecensus.operators import itemsets
from codecensus.plans import jobs
from tests.compare import same_rows
from tests.conftest import data_root


def transactions(spark, folder):
    langs = jobs.clean_languages(spark, str(data_root() / folder))
    seen = {}
    for r in langs.collect():
        seen.setdefault(r.repo_name, r.language_name)
    return [set(x for x in names if x is not None) for names in seen.values() if names]


def test_frequent_sets_match_brute_force(spark):
    tx = [t for t in transactions(spark, "odd") if t]
    n = len(tx)
    items = sorted({i for t in tx for i in t})
    frequent = {}
    level = [frozenset([i]) for i in items]
    while level:
        counts = {s: sum(1 for t in tx if s <= t) for s in level}
        keep = {s: c for s, c in counts.items() if c >= 0.01 * n}
        frequent.update(keep)
        grown = {a | b for a in keep for b in keep if len(a | b) == len(a) + 1}
        level = list(grown)
    want = [(sorted(s), c, len(s)) for s, c in frequent.items()]
    got = itemsets.frequent_language_sets(jobs.clean_languages(spark, str(data_root() / "odd"))).collect()
    ok, why = same_rows([tuple(r) for r in got], want)
    assert ok, why


def test_rules_match_brute_force(spark):
    tx = [t for t in transactions(spark, "odd") if t]
    n = len(tx)
    support = {}
    for t in tx:
        for i in t:
            support[(i,)] = support.get((i,), 0) + 1
        for a, b in combinations(sorted(t), 2):
            support[(a, b)] = support.get((a, b), 0) + 1
    want = []
    for (a, b), s in ((k, v) for k, v in support.items() if len(k) == 2):
        for x, y in ((a, b), (b, a)):
            conf = s / support[(x,)]
            if s >= 0.01 * n and conf >= 0.3:
                want.append((x, y, s, conf, conf / (support[(y,)] / n)))
    got = itemsets.language_association_rules(jobs.clean_languages(spark, str(data_root() / "odd"))).collect()
    ok, why = same_rows([tuple(r) for r in got], want)
    assert ok, why
