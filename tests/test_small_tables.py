"""Reports over a few hand-written rows, with results worked out by hand."""

from __future__ import annotations

import pytest

from codecensus.operators import activity, contents, files, languages, licenses
from tests.compare import same_rows

MAIN, MASTER, DEV, TAG = "refs/heads/main", "refs/heads/master", "refs/heads/dev", "refs/tags/v1"

LANGUAGES = [
    ("a/x", ["C", "Python", "C"], [10, 30, 5]),
    ("a/x", ["C", "Python", "C"], [10, 30, 5]),
    ("b/y", ["Python", "C"], [5, 5]),
    ("c/z", ["Rust", "Go"], [None, 7]),
    ("d/w", [], []),
    ("e/v", None, None),
    ("f/u", ["c"], [1]),
    ("i/r", ["C"], [None]),
]
LICENSES = [("a/x", "mit"), ("b/y", "mit "), ("c/z", None), ("f/u", "MIT"), ("g/t", "mit"), ("h/s", "  ")]
FILES = [
    ("a/x", MAIN, "README.md", 33188, "1"),
    ("a/x", MAIN, "README.md", 33188, "1"),
    ("a/x", MASTER, "src/LICENSE.txt", 33188, "2"),
    ("b/y", MASTER, "docs/copying", 33261, "1"),
    ("b/y", MASTER, "pom.xml", 33188, "5"),
    ("c/z", DEV, ".gitignore", 33188, "3"),
    ("c/z", TAG, None, 57344, None),
    ("z/n", MAIN, "a/b/c.TAR.GZ", 33188, "4"),
]
CONTENTS = [
    ("1", 10, False, "a/x", MAIN, "README.md"),
    ("3", 20, True, "c/z", DEV, "x/.gitignore"),
    ("2", 30, False, "a/x", MAIN, "src/LICENSE.txt"),
    ("9", 5, None, "c/z", TAG, None),
]
COMMITS = [
    ("c1", "[]", "[a/x]", "Ann@X.org ", "ann@x.org", 60, 1622505600, 1622505605),
    ("c1", "[]", "[a/x,b/y]", "Ann@X.org ", None, 60, 1622505600, 1622505605),
    ("c2", "[p]", "[b/y]", "bob@x.org", "ann@x.org", None, 1262304000, 1262303999),
    ("c3", "[p,q]", "[c/z]", None, "ann@x.org", -120, None, 5),
    ("c4", "[p,q,r]", "[old/one]", "ann@x.org", "ann@x.org", 0, 100, 100),
    ("c5", "[p,p]", "[a/x]", "Bob@x.org", "bob@x.org", 60, 1669852801, 1669852801),
    ("c6", "[p]", "[edge/e]", "cy@x.org", "cy@x.org", 0, 1606780800, 1606780800),
]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "languages": spark.createDataFrame(LANGUAGES, "repo_name string, language_name array<string>, language_bytes array<bigint>"),
        "licenses": spark.createDataFrame(LICENSES, "repo_name string, license string"),
        "files": spark.createDataFrame(FILES, "repo_name string, ref string, path string, mode bigint, id string"),
        "contents": spark.createDataFrame(
            CONTENTS, "id string, size bigint, binary boolean, sample_repo_name string, sample_ref string, sample_path string"
        ),
        "commits": spark.createDataFrame(
            COMMITS,
            "commit string, parent string, repo_name string, author_email string, committer_email string, "
            "tz_offset bigint, date_seconds bigint, committer_date_seconds bigint",
        ),
    }


RANKED = [
    (languages.top_language_sets, "languages", [(["C", "Python"], 2), (["Go", "Rust"], 1)]),
    (licenses.top_licenses, "licenses", [("mit", 2), ("  ", 1), ("MIT", 1), ("mit ", 1), (None, 1)]),
    (licenses.top_licenses_normalized, "licenses", [("mit", 4), (None, 2)]),
]


@pytest.mark.parametrize("report, inputs, want", RANKED, ids=lambda x: getattr(x, "__name__", ""))
def test_ranked_report(tables, report, inputs, want):
    ok, why = same_rows(report(*[tables[t] for t in inputs.split()]).collect(), want, ordered=True)
    assert ok, why


def test_language_activity_counts_recent_commits_only(tables):
    rows = activity.language_activity(tables["commits"], tables["languages"], days=730).collect()
    assert sorted(map(tuple, rows)) == [("C", 2, 2), ("Python", 2, 2)]


def test_file_modes_are_counted_per_row_and_repository(tables):
    rows = {r.mode: (r.files, r.repos) for r in files.file_mode_counts(tables["files"]).collect()}
    assert rows == {33188: (6, 4), 33261: (1, 1), 57344: (1, 1)}
