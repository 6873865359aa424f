"""Recommendations and word reports, on small made-up tables."""

from __future__ import annotations

import math
import random
import re
from itertools import permutations

import pytest

from codecensus.operators import activity, discovery, words
from codecensus.schemas import CONTENTS, FILES
from tests.test_guides import commits, languages, table


def components(groups):
    """The smallest member that each one reaches through groups that share members."""
    label = {r: r for g in groups for r in g}
    for _ in label:
        for g in groups:
            least = min(label[r] for r in g)
            label.update({r: least for r in g})
    return label


@pytest.mark.parametrize("crowd", [0, 2, 6, 1000])
def test_related_repositories_equal_a_comparison_of_all_pairs(spark, crowd):
    draw = random.Random(crowd)
    names = [f"r/{i:02}" for i in range(60)]
    rows = [(f"c{i}", f"[{draw.choice(names)}]", draw.choice(["bot@x", "Bot@x ", "b2@x", None, *(f"{int(draw.paretovariate(0.7)) % 40}@y" for _ in range(6))]), 1) for i in range(220)]
    rows += [(f"f{i}", f"[{','.join(draw.sample(names, 2))}]", "bot@x", 1) for i in range(12)]
    groups = [names_.strip("[]").split(",") for _, names_, _, _ in rows]
    family, own = components(groups), {}
    for (_, _, author, _), group in zip(rows, groups):
        for repo in group if author else ():
            own.setdefault(repo, set()).add(author.strip().lower())
    ranked = {}
    for a, b in permutations(own, 2):
        shared = len(own[a] & own[b])
        if shared and family[a] != family[b]:
            ranked.setdefault(a, []).append((-shared / len(own[a] | own[b]), -shared, b))
    want = {(a, i + 1, b, -n, -s) for a, found in ranked.items() for i, (s, n, b) in enumerate(sorted(found)[:5])}
    found = discovery.related_repositories(commits(spark, rows + rows[:50]), crowd=crowd).collect()
    assert len(found) == len(want) > 100 and {tuple(r) for r in found} == want


@pytest.mark.parametrize("block", [1, 1 << 14])
def test_related_repositories_shuffle_no_row_per_pair(spark, block):
    """Two authors of 400 repositories relate 79,800 pairs, which are counted where they are made."""
    context, names = spark.sparkContext, [f"r/{i:03}" for i in range(400)]
    rows = [(f"{author}{name}", f"[{name}]", author, 1) for author in ("x", "y") for name in names]
    context.setJobGroup(f"related {block}", "related repositories of two authors")
    try:
        found = discovery.related_repositories(commits(spark, rows), block=block).collect()
    finally:
        for name in ("spark.jobGroup.id", "spark.job.description"):
            context.setLocalProperty(name, None)
    want = {(a, i + 1, b, 2, 1.0) for a in names for i, b in enumerate([b for b in names[:6] if b != a][:5])}
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    context._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = [context.statusTracker().getJobInfo(job) for job in context.statusTracker().getJobIdsForGroup(f"related {block}")]
    # Skipped stages write nothing, and Spark forgets them first.
    stages = {stage for job in jobs for stage in job.stageIds if context.statusTracker().getStageInfo(stage)}
    shuffled = sum(context._jsc.sc().statusStore().lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)
    assert 800 < shuffled < 79_800


def test_projects_to_study_name_one_repository_of_each_family(spark):
    now = activity.DEFAULT_AS_OF
    history = [("1", "[a/1,a/2]", "x", now), ("2", "[a/2]", "y", now), ("3", "[a/3]", "z", 1), ("4", "[a/4]", "z", now), ("5", "[a/5]", None, now), ("6", "[a/6]", "z", now)]
    langs = languages(spark, **{f"a/{i}": {"C": 2, "Go": 1} for i in range(1, 6)}, **{"a/6": {"Go": 1}})
    files = table(spark, FILES, [{"repo_name": f"a/{i}", "ref": "m", "path": p, "id": "1", "mode": 1} for i, p in ((1, "README.md"), (2, "d/README.md"), (3, "README.md"), (4, "readme.md"), (5, "README.md"), (6, "README.md"))])
    licenses = spark.createDataFrame([("a/2", "MIT "), ("a/6", None)], "repo_name string, license string")
    found = discovery.projects_to_study(langs, licenses, files.union(files), commits(spark, history * 2)).collect()
    assert sorted(map(tuple, found)) == [("C", 1, "a/2", "MIT ", 2, 2, now), ("C", 2, "a/5", None, 0, 1, now), ("Go", 1, "a/6", None, 1, 1, now)]


def bodies(spark, texts):
    return table(spark, CONTENTS, [{"id": f"{i:02}", "sample_path": p, "content": t} for i, (p, t) in enumerate(texts)])


def test_search_scores_files_by_their_words(spark, scratch_dir):
    texts = ["json cache", "JSON_json; x", "", None, "x " * 40 + "cache", "cache json", "K caché", "jsons", "json"]
    words.store_search_index(bodies(spark, [("a", t) for t in texts]), f"{scratch_dir}/index")
    files = {f"{i:02}": [w.lower() for w in re.findall("[A-Za-z0-9]+", t)] for i, t in enumerate(texts) if t is not None}
    mean = sum(map(len, files.values())) / len(files)

    def score(own, query):
        total = 0.0
        for w in query:
            n, f = sum(w in o for o in files.values()), own.count(w)
            total += math.log(1 + (len(files) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(own) / mean)
        return total

    for text, query in (("json cache", ["cache", "json"]), ("Cache, JSON json", ["cache", "json"]), ("k", ["k"]), ("x none", ["none", "x"]), ("-", [])):
        found = sorted(map(tuple, words.search_code(spark, f"{scratch_dir}/index", text, k=4).collect()))
        want = sorted((-score(own, query), i) for i, own in files.items() if {*own} & {*query})[:4]
        assert [(r[0], r[1]) for r in found] == [(n + 1, i) for n, (_, i) in enumerate(want)]
        assert [r[4] for r in found] == pytest.approx([-s for s, _ in want])


def test_a_search_reads_only_its_own_words(spark, scratch_dir):
    words.store_search_index(bodies(spark, [("a", "json")]), f"{scratch_dir}/index")
    plan = words.search_code(spark, f"{scratch_dir}/index", "json")._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: \[.*(In|EqualTo)\(word, ?\[?json", plan)


def test_distinctive_words_settle_equal_leads_by_name(spark):
    texts = [("a.py", "def b a 1x x1"), ("b.py", "def a b"), ("c.c", "int a"), ("x/Dockerfile", "FROM"), (None, "int FROM def"), ("d.c", ""), ("e.c", None), ("n", "ét")]
    found = {}
    for language, rank, word, share, other in sorted(map(tuple, words.distinctive_words_by_language(bodies(spark, texts)).collect())):
        found.setdefault(language, []).append((word, share, other))
        assert rank == len(found[language])
    assert set(found) == {"Python", "C", "Dockerfile"}
    assert found["Python"] == [("b", 1.0, 0.0), ("a", 1.0, 0.2), ("def", 1.0, 0.2), ("x1", 0.5, 0.0)]
    assert found["C"] == [("int", 0.5, 0.2), ("a", 0.5, 0.4)] and found["Dockerfile"] == [("FROM", 1.0, 1 / 6)]


def test_distinctive_words_of_the_only_language(spark):
    found = words.distinctive_words_by_language(bodies(spark, [("a.py", "b a"), ("b.py", "b")])).collect()
    assert [tuple(r)[1:] for r in sorted(found) if r.language == "Python"] == [(1, "b", 1.0, 0.0), (2, "a", 0.5, 0.0)]
    assert words.distinctive_words_by_language(bodies(spark, [])).collect() == []
