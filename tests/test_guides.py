"""Reports that join several exports, on hand-written rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from codecensus.operators import activity, contents, guides, license_texts
from codecensus.plans import jobs, pipeline
from codecensus.schemas import CLEAN_COMMITS, CONTENTS, FILES, LANGUAGES
from codecensus.sources.results import read_result, write_table
from codecensus.operators.cleaning import clean_languages
from tests.conftest import data_root

DAY = 86400


def commits(spark, rows):
    """Cleaned commits from ``(commit, repositories, author, date)``."""
    names = CLEAN_COMMITS.fieldNames()
    values = [dict(zip(("commit", "repo_name", "author_email", "date_seconds"), r)) for r in rows]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], CLEAN_COMMITS)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def languages(spark, **repos):
    rows = [{"repo_name": r, "language": str({"language": [{"name": n, "bytes": b} for n, b in entries.items()]})} for r, entries in repos.items()]
    return clean_languages(table(spark, LANGUAGES, rows))


def test_bus_factor_equals_a_plain_sort(spark):
    draw = random.Random(2)
    rows = [(f"c{i}", "[big/one]" if i % 3 else f"[a/{draw.randrange(40)},a/{draw.randrange(40)}]", draw.choice(["A@x ", "a@x", f"{int(draw.paretovariate(0.6)) % 90}@y", None]), 1) for i in range(1500)]
    pairs = {(r, a.strip().lower(), c) for c, names, a, _ in rows if a for r in names.strip("[]").split(",")}
    want = {}
    for repo in {r for r, *_ in pairs}:
        each = sorted(Counter(a for r, a, _ in pairs if r == repo).values(), reverse=True)
        want[repo] = (sum(each), len(each), next(k for k in range(1, len(each) + 1) if 2 * sum(each[:k]) >= sum(each)))
    found = activity.repo_bus_factor(commits(spark, rows + rows[:300])).collect()
    assert {r.repo_name: (r.commits, r.authors, r.bus_factor) for r in found} == want and len(found) == len(want)


def test_retention_counts_each_author_once_a_year(spark):
    year = 365.25 * DAY
    at = lambda y: int((y - 1970 + 0.5) * year)
    rows = [("1", "[a/x]", "a@x", at(2010)), ("2", "[a/x]", "A@x", at(2010)), ("3", "[a/x]", "a@x", at(2013)), ("4", "[a/x]", "b@x", at(2010))]
    rows += [("5", "[a/x]", "b@x", at(2001)), ("6", "[a/x]", "b@x", at(2030)), ("7", "[a/x]", "b@x", None), ("8", "[a/x]", None, at(2010)), ("9", "[a/x]", "c@x", at(2013))]
    found = activity.author_retention(commits(spark, rows * 2)).collect()
    assert sorted(map(tuple, found)) == [(2010, 0, 2, 1.0), (2010, 3, 1, 0.5), (2013, 0, 1, 1.0)]


def test_indentation_counts_lines_by_their_first_character(spark):
    texts = ["\ta\n b\n\tc", " a\r\n b", "\t\n ", "", None, "a\tb", "  \n\t \t\n\t"]
    rows = [{"id": str(i), "content": t, "sample_path": "x/a.PY"} for i, t in enumerate(texts)] + [{"id": "n", "content": "\tx", "sample_path": None}]
    found = contents.indentation_by_extension(table(spark, CONTENTS, rows)).collect()
    assert sorted(map(tuple, found), key=str) == [("py", 6, 2, 1), (None, 1, 1, 0)]


def test_similar_texts_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(8)
    words = [f"w{i:03}" for i in range(300)]
    texts = [(f"l{i}", sorted(draw.sample(words, draw.randrange(1, 120)))) for i in range(25)]
    texts += [("same", texts[0][1]), ("Aame", texts[0][1]), ("l3", texts[4][1])]
    bodies = []
    for _, own in texts * 12:
        kept = [w for w in own if draw.random() > 0.1 * draw.random() * 2]
        bodies.append(sorted({*kept, *draw.sample(words, draw.randrange(0, 1 + len(own) // 10))}))
    bodies += [[], ["zzz"], texts[2][1]]

    def plain(body):
        best = max((2 * len({*body} & {*t}) / (len(body) + len(t)), [-ord(c) for c in name], name) for name, t in texts)
        return best[2] if best[0] >= 0.9 else None

    found = license_texts.similar_texts(spark.createDataFrame([(b,) for b in bodies], "words array<string>"), spark.createDataFrame(texts, "license string, words array<string>"))
    want = {tuple(b): plain(b) for b in bodies if plain(b)}
    assert 50 < len(want) < len({map(tuple, bodies)}) + len(bodies)
    assert {tuple(r.words): r.license for r in found.collect()} == want


def test_license_files_are_shuffled_without_their_words(spark):
    files = spark.createDataFrame([("a/1", "use it freely"), ("a/2", "ask us first"), ("a/3", None)], "sample_repo_name string, content string")
    texts = spark.createDataFrame([("mit", "Use it, freely."), ("own", "ask us first")], "license string, text string")
    recorded = spark.createDataFrame([("a/1", "Own"), ("a/2", "own"), ("a/3", "mit")], "repo_name string, license string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = license_texts.license_change_candidates(recorded, files, texts)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in found.collect()] == [("a/1", "own", ["mit"])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "hashpartitioning(" in plan and "hashpartitioning(words" not in plan


def test_license_files_are_split_into_words_once_and_compared_where_they_lie(spark):
    mit, own = "Use it, freely.", "ask us first"
    rows = [("a/1", mit), ("a/1", mit), ("a/1", own), ("a/1", None), ("a/2", "ASK\tus first"), ("a/2", "..."), ("a/3", None), ("a/4", mit), ("a/5", mit), (None, mit), ("a/6", "ask nobody at all")]
    files = spark.createDataFrame(rows, "sample_repo_name string, content string")
    texts = spark.createDataFrame([("mit", mit), ("MIT ", mit), ("own", own), ("own", own), (" ", own), ("void", ""), ("void", None), (None, mit)], "license string, text string")
    recorded = spark.createDataFrame([("a/1", "gpl"), ("a/2", "Own "), ("a/3", "mit"), ("a/4", None), ("a/5", " "), (None, "gpl"), ("a/6", "gpl")], "repo_name string, license string")
    found = license_texts.license_change_candidates(recorded, files, texts)
    assert found._jdf.queryExecution().executedPlan().toString().count("regexp_extract_all(content") == 1
    assert [tuple(r) for r in found.collect()] == [("a/1", "gpl", ["mit", "own"])]


def test_source_files_know_endings_of_any_length(spark):
    paths = ["a.py", "b/Dockerfile", "my.Dockerfile", "c.PY", ".py", "d", None, "e.kicad_pcb", "x.pl", "x.pl"]
    files = table(spark, FILES, [{"repo_name": f"r/{i % 2}", "ref": "m", "path": p, "id": "1", "mode": 1} for i, p in enumerate(paths)])
    found = {r.language: tuple(r)[1:] for r in guides.source_files_by_language(files, languages(spark, **{"r/0": {"Python": 1, "Perl": 2}, "r/9": {"Perl": 1, "None such": 1}})).collect()}
    assert len(found) == 357 and found["Python"] == (".py", 2, 1, 1, 1) and found["Dockerfile"] == ("Dockerfile", 2, 2, 0, 0)
    assert found["Perl"] == (".pl", 2, 2, 2, 1) and found["Prolog"] == (".pl", 2, 2, 0, 0) and found["KiCad"][1] == found["KiCad Layout"][1] == 1


def test_guide_settles_ties_by_name_and_leaves_empty_rankings_null(spark):
    langs = languages(spark, **{"a/1": {"C": 1, "Go": 1, "Awk": 1}, "a/2": {"C": 1}, "a/3": {"Nim": 5}})
    files = table(spark, FILES, [{"repo_name": r, "ref": "m", "path": p, "id": "1", "mode": 1} for r, p in (("a/1", "README.md"), ("a/1", "pom.xml"), ("a/2", "Makefile"), ("a/9", "Makefile"))])
    licenses = spark.createDataFrame([("a/1", "MIT "), ("a/2", " "), ("a/3", None)], "repo_name string, license string")
    bodies = table(spark, CONTENTS, [{"id": str(i), "sample_repo_name": "a/2", "sample_path": "x.c", "content": f"#include {n}\n"} for i, n in enumerate(["b", "a"])])
    history = commits(spark, [("1", "[a/2,a/1]", "x", activity.DEFAULT_AS_OF)])
    found = {r.language: tuple(r)[1:] for r in guides.language_guide(langs.union(langs), licenses, files, bodies, history).collect()}
    assert found == {
        "C": (2, 1, 2, "Awk", "mit", "Makefile", "a"), "Go": (1, 1, 1, "Awk", "mit", "pom.xml", None),
        "Awk": (1, 1, 1, "C", "mit", "pom.xml", None), "Nim": (1, 0, 0, None, None, None, None),
    }


def test_reports_on_cleaned_tables_equal_those_on_exports(spark):
    root = str(data_root() / "odd")
    found = [tuple(r) for r in pipeline.reports_on_cleaned_tables_job(spark, root).collect()]
    for report in ("top_languages", "top_single_languages", "most_active_repos", "top_dependencies"):
        want = [(i + 1, *r) for i, r in enumerate(map(tuple, getattr(jobs, report)(spark, root).collect()))]
        for fmt in ("csv", "columnar"):
            assert sorted(r[2:] for r in found if r[:2] == (fmt, report)) == want


def test_exports_are_decoded_once_for_all_stored_forms(spark, scratch_dir, monkeypatch):
    read = []
    monkeypatch.setattr(pipeline, "write_table", lambda table, path, **options: read.extend(table.inputFiles()) or write_table(table, path, **options))
    pipeline.reports_on_cleaned_tables(spark, str(data_root() / "odd"), scratch_dir)
    exports = [name.rsplit("/", 1)[1] for name in read if scratch_dir not in name]
    assert len(read) > 2 and sorted(exports) == ["commits.parquet", "languages.parquet"]


def test_a_stored_table_without_a_needed_column_is_refused(spark, scratch_dir):
    for fmt in ("csv", "parquet"):
        path = write_table(spark.createDataFrame([("1", "x")], "commit string, other string"), f"{scratch_dir}/{fmt}", fmt=fmt)
        with pytest.raises(ValueError, match="date_seconds"):
            read_result(spark, path, CLEAN_COMMITS, fmt)
