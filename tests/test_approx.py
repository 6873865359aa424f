"""Approximate reports stay within their stated error of the exact values."""

from __future__ import annotations

import math

import duckdb

from codecensus.plans import jobs
from tests.conftest import data_root


def test_distinct_file_names_within_3_percent(spark):
    root = data_root() / "sf0.1"
    got = jobs.approx_distinct_file_names(spark, str(root)).first()
    exact, files = duckdb.connect().execute(
        f"SELECT count(DISTINCT regexp_extract(path, '[^/]*$')), count(path) FROM read_parquet('{root}/files.parquet')"
    ).fetchone()
    assert got.files == files
    assert abs(got.file_names - exact) <= 0.03 * exact


def test_distinct_authors_within_5_percent(spark):
    root = str(data_root() / "sf0.01")
    got = {r.repo_name: r.authors for r in jobs.approx_distinct_authors_per_repo(spark, root).collect()}
    want = {r.repo_name: r.authors for r in jobs.repo_activity_summary(spark, root).where("authors > 0").collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in want.items())


def test_size_quantiles_within_rank_bounds(spark):
    root = data_root() / "sf0.1"
    rows = jobs.approx_content_size_quantiles(spark, str(root)).collect()
    con = duckdb.connect()
    sizes = {}
    for ext, size in con.execute(
        f"""SELECT CASE WHEN strpos(substr(regexp_extract(sample_path, '[^/]*$'), 2), '.') > 0
                   THEN lower(regexp_extract(regexp_extract(sample_path, '[^/]*$'), '[^.]*$')) END, size
            FROM read_parquet('{root}/contents.parquet') WHERE NOT "binary" """
    ).fetchall():
        sizes.setdefault(ext, []).append(size)
    assert {r.extension for r in rows} == set(sizes)
    for r in rows:
        s = sorted(sizes[r.extension])
        n = len(s)
        assert r.files == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = s[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = s[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= v <= hi, (r.extension, q, v, lo, hi)
