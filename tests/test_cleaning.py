"""Cleaning edge cases on rows built by the tests.

The identity and language records below are made up for the tests; several
are deliberately malformed.
"""

from __future__ import annotations

from codecensus.operators import cleaning
from codecensus.operators.languages import (
    language_combinations,
    multi_language_stats,
    repos_using_language,
    top_languages,
    top_single_languages,
)


def langs(spark, texts):
    rows = [(f"r{i}", t) for i, t in enumerate(texts)]
    return cleaning.clean_languages(spark.createDataFrame(rows, "repo_name string, language string"))


def test_language_record_forms(spark):
    texts = [
        '{"language":[{"name":"C","bytes":"10"},{"name":"Go","bytes":5}]}',
        "{'language': [{'name': 'C', 'bytes': '10'}, {'name': 'Go', 'bytes': 5}]}",
        "{'language': [{'name': \"Cap'n Proto\", 'bytes': 7}, {'name': 'C', 'bytes': 1.0}]}",
        '{"language":[]}', '{"language":null}', "{'language': None}", "{}",
        "{broken", None, "{'language': [{'name': 'C', 'bytes': 'x'}, {'name': 'C', 'bytes': 2}]}",
    ]
    got = [(r.language_name, r.language_bytes) for r in langs(spark, texts).orderBy("repo_name").collect()]
    assert got == [
        (["C", "Go"], [10, 5]), (["C", "Go"], [10, 5]), (["Cap'n Proto", "C"], [7, 1]),
        ([], []), ([], []), ([], []), ([], []), (None, None), (None, None), (["C", "C"], [None, 2]),
    ]


def test_language_reports_edges(spark):
    df = cleaning.language_lists(
        spark.createDataFrame([("a", "['C', 'C']"), ("b", "[]"), ("c", None)], "repo_name string, language_name string")
    )
    assert [tuple(r) for r in top_languages(df).collect()] == [("C", 2)]
    single = cleaning.language_lists(
        spark.createDataFrame([("a", "['C']"), ("b", "['C']"), ("c", "['C', 'Go']"), ("d", "[]")], "repo_name string, language_name string")
    )
    assert [tuple(r) for r in top_single_languages(single).collect()] == [("C", 2)]
    stats = cleaning.language_lists(
        spark.createDataFrame([("a", "['C', 'Go']"), ("b", "['C']"), ("c", "[]"), ("d", None)], "repo_name string, language_name string")
    )
    assert [tuple(r) for r in multi_language_stats(stats).collect()] == [(1, 1.0)]
    combos = cleaning.language_lists(
        spark.createDataFrame(
            [("a", "['C', 'Go']"), ("b", "['Go', 'C']"), ("c", "['C']"), ("d", "['C++', 'Go']")],
            "repo_name string, language_name string",
        )
    )
    got = sorted(tuple(r) for r in language_combinations(combos, "C").collect())
    assert got == [(["C", "Go"], 1), (["Go", "C"], 1)]
    users = cleaning.language_lists(
        spark.createDataFrame([("r1", "['C']"), ("r2", "['C++']"), ("r3", "['c']")], "repo_name string, language_name string")
    )
    assert [r[0] for r in repos_using_language(users, "C").collect()] == ["r1"]


def commits(spark, authors):
    rows = [(f"c{i}", "t", "[]", a, None, "s", "m", "[r/x]") for i, a in enumerate(authors)]
    schema = "commit string, tree string, parent string, author string, committer string, subject string, message string, repo_name string"
    return spark.createDataFrame(rows, schema)


AUTHOR_COLS = ["author_name", "author_email", "author_time_sec", "tz_offset", "date_seconds", "date_nanos"]


def test_identity_records(spark):
    cells = [
        '{"author":{"name":"a","email":"e","time_sec":"5","date":{}}}',
        '{"author":{"name":"a","time_sec":5,"date":{"seconds":1}}}',
        '{"author":{"name":"a","email":null,"time_sec":5,"tz_offset":-120,"date":{"seconds":1600000000.0,"nanos":0}}}',
        "{broken",
        "{'author':{'name':'a','email':'e','time_sec':5,'date':{}}}",
        None,
        '{"author":{"name":"a","email":"e","time_sec":5,"date":null}}',
        '{"Author":{"name":"a","email":"e","time_sec":5,"date":{}}}',
        '{"author":{"name":" A ","email":"E@X","time_sec":"1.5","date":{"seconds":"12"}}}',
    ]
    df = cleaning.clean_commits(commits(spark, cells)).orderBy("commit")
    got = [tuple(r[c] for c in AUTHOR_COLS) for r in df.collect()]
    none = (None,) * 6
    assert got == [
        ("a", "e", 5, None, None, None),
        none,
        ("a", None, 5, -120, 1600000000, 0),
        none, none, none, none, none,
        (" A ", "E@X", None, None, 12, None),
    ]
    reasons = {
        (r.commit, r.reason)
        for r in cleaning.identity_quarantine(commits(spark, cells)).where("role = 'author'").collect()
    }
    assert reasons == {
        ("c1", "incomplete"), ("c3", "malformed"), ("c4", "malformed"), ("c5", "null"),
        ("c6", "incomplete"), ("c7", "incomplete"),
    }


def test_cleaners_keep_row_count(spark):
    cells = ["{broken", None, '{"author":{}}'] * 3
    assert cleaning.clean_commits(commits(spark, cells)).count() == len(cells)
