"""Commit activity reports on rows built by the tests (cleaned form)."""

from __future__ import annotations

from codecensus import schemas
from codecensus.operators import activity

CUT = activity.cutoff()


def cleaned(spark, rows):
    """Rows of (commit, repo_name, date_seconds, author_email, tz_offset, subject)."""
    names = schemas.CLEAN_COMMITS.fieldNames()
    full = []
    for commit, repo, date, email, tz, subject in rows:
        values = dict.fromkeys(names)
        values.update(commit=commit, repo_name=repo, date_seconds=date, author_email=email, tz_offset=tz,
                      subject=subject, message=subject, parent="[]", tree="t")
        full.append(tuple(values[n] for n in names))
    return spark.createDataFrame(full, schemas.CLEAN_COMMITS)


def test_recent_is_strict(spark):
    df = cleaned(spark, [("a", "[r]", None, None, None, "s"), ("b", "[r]", CUT, None, None, "s"), ("c", "[r]", CUT + 1, None, None, "s")])
    assert [r.commit for r in activity.recent_commits(df).collect()] == ["c"]


def test_most_active_variants(spark):
    rows = [(f"o{i}", "[r1]", CUT - 100, None, None, "s") for i in range(5)]
    rows += [("n1", "[r1]", CUT + 5, None, None, "s"), ("n2", "[r2]", CUT + 5, None, None, "s"), ("n3", "[r2]", CUT + 9, None, None, "s")]
    rows += [(f"x{i}", "[r3]", CUT - 9, None, None, "s") for i in range(9)]
    df = cleaned(spark, rows)
    assert [tuple(r) for r in activity.most_active_repos(df).collect()] == [("[r2]", 2), ("[r1]", 1)]
    assert [tuple(r) for r in activity.most_active_repos(df, count="lifetime").collect()] == [("[r1]", 6), ("[r2]", 2)]
    split = cleaned(spark, [("a", "[a/x,b/x]", CUT + 1, None, None, "s"), ("b", "[a/x]", CUT + 1, None, None, "s"), ("c", "[a/x, a/x]", CUT + 1, None, None, "s")])
    assert [tuple(r) for r in activity.most_active_repos(split).collect()] == [("[a/x, a/x]", 1), ("[a/x,b/x]", 1), ("[a/x]", 1)]
    assert [tuple(r) for r in activity.most_active_repos(split, split_repos=True).collect()] == [("a/x", 3), ("b/x", 1)]


def test_top_k_under_any_partitioning(spark):
    rows = [(f"c{r}-{i}", f"[r{r:02d}]", CUT + 1, None, None, "s") for r in range(30) for i in range(r + 1)]
    df = cleaned(spark, rows)
    want = [(f"[r{r:02d}]", r + 1) for r in range(29, 4, -1)]
    for parts in (1, 3, 17):
        got = [tuple(r) for r in activity.most_active_repos(df.repartition(parts)).collect()]
        assert got == want


def test_calendar_parts(spark):
    rows = [("a", "[r]", -1, "A@x ", 0, "fix(core)!: x"), ("b", "[r]", 0, "a@x", -60, "Merge branch"),
            ("c", "[r]", 4102444800, None, None, "feat: y"), ("c", "[r]", 4102444800, None, None, "feat: y"),
            ("d", "[r]", 951782400, " b@y", 330, "fixes: z")]
    df = cleaned(spark, rows)
    years = sorted(tuple(r) for r in activity.commits_per_year(df).collect())
    assert years == [(1969, 1), (1970, 1), (2000, 1), (2100, 1)]
    months = sorted(tuple(r) for r in activity.monthly_active_repos(df).collect())
    assert months == [("1969-12", 1, 1), ("1970-01", 1, 1), ("2000-02", 1, 1), ("2100-01", 1, 1)]
    cells = sorted(tuple(r) for r in activity.commit_hour_weekday(df).collect())
    # 1969-12-31 23:59:59 is a Wednesday; 1970-01-01 00:00 at -60 minutes is Wednesday 23:00;
    # 2000-02-29 00:00 at +330 minutes is Tuesday 05:30; 2100-01-01 is a Friday.
    assert cells == [(2, 5, 1), (3, 23, 2), (5, 0, 1)]
    kinds = dict(tuple(r) for r in activity.commit_message_prefixes(df).collect())
    assert kinds == {"fix": 1, "merge": 1, "feat": 1, "fixes": 1}
    authors = [tuple(r) for r in activity.top_authors(df).collect()]
    assert authors == [("a@x", 2, 1), ("b@y", 1, 1)]


def test_calendar_reports_take_any_date(spark):
    """Dates in milliseconds, nanoseconds and at the ends of a bigint abort nothing."""
    dates = [1600000000, 1600000000000, 1600000000000000000, (1 << 63) - 1, -(1 << 63), -1, -62167219201, None]
    df = cleaned(spark, [(f"c{i}", "[a/x]", d, f"{i}@x", None if i % 2 else -(1 << 63) + i, "s") for i, d in enumerate(dates)])
    years = {2020: 1, 52671: 1, 1969: 1, -1: 1, None: 3}
    assert {r.year: r.commits for r in activity.commits_per_year(df).collect()} == years
    assert {r.year: r.new_authors for r in activity.new_authors_per_year(df).collect()} == years
    months = {r.month for r in activity.monthly_active_repos(df).collect()}
    assert {"2020-09", "52671-12", "1969-12", "-1-12"} < months and len(months) == 7
    assert sum(r.commits for r in activity.commit_hour_weekday(df).collect()) == 7
    assert activity.first_commit_years(df).collect() == [("a/x", None)]
    assert sum(r.authors for r in activity.author_retention(df).collect()) == 1


def test_local_weekday_and_hour(spark):
    # Sunday 2020-09-13 12:26:40 UTC; an offset of 11:45 leads into Monday, one of -13 hours into Saturday.
    df = cleaned(spark, [("a", "[r]", 1600000000, None, None, "s"), ("b", "[r]", 1600000000, None, 705, "s"), ("c", "[r]", 1600000000, None, -780, "s")])
    assert sorted(map(tuple, activity.commit_hour_weekday(df).collect())) == [(1, 0, 1), (6, 23, 1), (7, 12, 1)]
