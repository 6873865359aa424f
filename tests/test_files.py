"""File-listing reports on rows built by the tests, including odd rows."""

from __future__ import annotations

from codecensus.operators import files as f

SCHEMA = "repo_name string, ref string, path string, mode bigint, id string, symlink_target string"
MAIN, MASTER, DEV = "refs/heads/main", "refs/heads/master", "refs/heads/develop"


def listing(spark, rows):
    return spark.createDataFrame([(r, ref, p, 33188, "0" * 40, None) for r, ref, p in rows], SCHEMA)


def test_main_vs_master(spark):
    rows = [("r1", MAIN, "a"), ("r1", MAIN, "b"), ("r1", MASTER, "c"), ("r2", MASTER, "a"), ("r3", DEV, "a")]
    assert [tuple(r) for r in f.main_vs_master(listing(spark, rows)).collect()] == [(1, 2)]
    assert [tuple(r) for r in f.main_vs_master(listing(spark, [("r", DEV, "a")])).collect()] == [(0, 0)]


def test_readme_and_markdown(spark):
    rows = [("r1", MASTER, "README.md"), ("r1", MASTER, "d/README.md.bak"), ("r1", MASTER, "a.c"),
            ("r2", MASTER, "readme.md"), ("r2", MASTER, None)]
    df = listing(spark, rows)
    assert [tuple(r) for r in f.readme_coverage(df, "files").collect()] == [(2, 3)]
    assert [tuple(r) for r in f.readme_coverage(df, "repos").collect()] == [(1, 1)]
    md = listing(spark, [("r1", MASTER, "a.md"), ("r1", MASTER, "b.md5"), ("r1", MASTER, "README.md"),
                         ("r2", MASTER, "readme.md"), ("r3", MASTER, "README.md")])
    assert [tuple(r) for r in f.markdown_coverage(md, "files").collect()] == [(3,)]
    assert [tuple(r) for r in f.markdown_coverage(md, "repos").collect()] == [(2,)]
    empty = listing(spark, [])
    assert [tuple(r) for r in f.readme_coverage(empty).collect()] == [(0, 0)]
    assert [tuple(r) for r in f.markdown_coverage(empty, "repos").collect()] == [(0,)]


def test_build_tools(spark):
    rows = [("r1", MASTER, "Makefile"), ("r1", MASTER, "d/Makefile.am"), ("r2", MASTER, "Dockerfiles/build.sh"),
            ("r2", MASTER, "a.xcodeproj/x"), ("r2", MASTER, None), ("r2", MASTER, "Dockerfiles/build.sh")]
    df = listing(spark, rows)
    pairs = sorted(tuple(r) for r in f.build_tool_repos(df).collect())
    assert pairs == [("Dockerfile", "r2"), ("Makefile", "r1"), ("build.sh", "r2")]
    usage = [tuple(r) for r in f.build_tool_usage(df).collect()]
    assert len(usage) == 14
    assert usage[:3] == [("Dockerfile", 1), ("Makefile", 1), ("build.sh", 1)]
    assert all(n == 0 for _, n in usage[3:])


def test_repo_file_summary_and_vendored(spark):
    rows = [("r1", MASTER, "node_modules/x/a.js"), ("r1", MAIN, "node_modules/x/a.js"), ("r1", MAIN, "node_modules/x/a.js"),
            ("r1", MASTER, "README.md"), ("r2", MASTER, "src/vendor"), ("r2", MASTER, None), ("r3", MASTER, "lib/third_party/pom.xml")]
    df = listing(spark, rows)
    summary = {r.repo_name: tuple(r)[1:] for r in f.repo_file_summary(df).collect()}
    assert summary == {"r1": (3, 2, True, []), "r2": (1, 1, False, []), "r3": (1, 1, False, ["pom.xml"])}
    vendored = dict(tuple(r) for r in f.vendored_dir_repos(df).collect())
    assert vendored == {"node_modules": 1, "vendor": 0, "third_party": 1}


def test_plans_scan_files_once(spark):
    df = listing(spark, [("r1", MASTER, "Makefile")])
    plan = f.build_tool_usage(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    top = f.readme_coverage(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in top


def test_reports_from_one_profile_match(spark):
    from tests.conftest import data_root
    from codecensus.sources.tables import read_table

    for folder in ("odd", "sf0.01"):
        df = read_table(spark, str(data_root() / folder), "files")
        profile = f.reports_from_flags(f.repo_file_flags(df))
        assert profile["main_vs_master"].collect() == f.main_vs_master(df).collect()
        assert profile["readme_coverage"].collect() == f.readme_coverage(df).collect()
        assert profile["markdown_coverage"].collect() == f.markdown_coverage(df).collect()
        assert profile["build_tool_usage"].collect() == f.build_tool_usage(df).collect()
    empty = listing(spark, [])
    profile = f.reports_from_flags(f.repo_file_flags(empty))
    assert [tuple(r) for r in profile["readme_coverage"].collect()] == [(0, 0)]
    assert [tuple(r) for r in profile["main_vs_master"].collect()] == [(0, 0)]
    assert len(profile["build_tool_usage"].collect()) == 14
