"""Dependency reports on built file bodies."""

from __future__ import annotations

from codecensus import schemas
from codecensus.operators import cleaning, dependencies


def bodies(spark, rows):
    full = [(f"{i:040x}", 1, content, False, 1, repo, "refs/heads/master", path, 33188, None) for i, (repo, path, content) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.CONTENTS)


def langs(spark, rows):
    return cleaning.language_lists(spark.createDataFrame(rows, "repo_name string, language_name string"))


def test_first_and_all_imports(spark):
    c = bodies(spark, [("r1", "a.py", "import os.path\nfrom x import y"), ("r1", "b.c", "#include <stdio.h>"),
                       ("r1", "c.py", None), ("r2", "d.py", "import sys")])
    l = langs(spark, [("r1", "['Python', 'C']"), ("r1", "['Python', 'C']")])
    assert sorted(tuple(r) for r in dependencies.top_dependencies(c, l, "Python").collect()) == [("os", 1)]
    assert sorted(tuple(r) for r in dependencies.top_dependencies(c, l, "Python", matches="all").collect()) == [("os", 1), ("y", 1)]
    assert dependencies.top_dependencies(c, l, "C").collect() == []
    files = dependencies.import_files(c, l, "Python").collect()
    assert [r.sample_path for r in files] == ["a.py"]


def test_unknown_language_takes_every_path(spark):
    c = bodies(spark, [("r1", "x.weird", "include foo"), ("r1", None, "import bar")])
    l = langs(spark, [("r1", "['Weirdlang']")])
    assert [r.sample_path for r in dependencies.import_files(c, l, "Weirdlang").collect()] == ["x.weird"]


def test_by_language_ranks(spark):
    c = bodies(spark, [("r1", f"f{i}.py", f"import m{i % 3}") for i in range(9)] + [("r1", "g.rb", "include Comparable")])
    l = langs(spark, [("r1", "['Python', 'Ruby']")])
    got = sorted(tuple(r) for r in dependencies.top_dependencies_by_language(c, l).collect())
    assert got == [("Python", 1, "m0", 3), ("Python", 2, "m1", 3), ("Python", 3, "m2", 3), ("Ruby", 1, "Comparable", 1)]
    counts = sorted(tuple(r) for r in dependencies.dependency_repo_counts(c, l, "Python").collect())
    assert counts == [("m0", 1, 3), ("m1", 1, 3), ("m2", 1, 3)]
