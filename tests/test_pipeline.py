"""Write-side jobs: refusing to overwrite input, resuming, and round trips."""

from __future__ import annotations

import os
import shutil

import pytest

from codecensus import schemas
from codecensus.operators import cleaning
from codecensus.plans import pipeline
from codecensus.sources.results import read_result, write_result, write_table
from tests.compare import same_rows
from tests.conftest import data_root


def copy_tables(dst):
    src = data_root() / "sf0.001"
    for t in pipeline.TABLES:
        shutil.copy(src / f"{t}.parquet", os.path.join(dst, f"{t}.parquet"))
    return dst


def test_write_table_refuses_input(spark, scratch_dir):
    root = copy_tables(scratch_dir)
    source = os.path.join(root, "languages.parquet")
    before = os.path.getsize(source)
    with pytest.raises(ValueError):
        pipeline.write_clean_languages(spark, root, source)
    assert os.path.getsize(source) == before


def test_writes_refuse_a_folder_with_other_files(spark, scratch_dir):
    kept = os.path.join(scratch_dir, "notes.txt")
    with open(kept, "w") as file:
        file.write("keep")
    df = spark.range(1)
    for write in (lambda: write_table(df, scratch_dir), lambda: write_table(df, kept), lambda: write_result(df, os.path.dirname(scratch_dir), os.path.basename(scratch_dir))):
        with pytest.raises(ValueError, match="refusing to replace"):
            write()
    assert open(kept).read() == "keep"


def test_clean_languages_rerun_same(spark, scratch_dir):
    root = copy_tables(scratch_dir)
    out = os.path.join(scratch_dir, "clean")
    first = sorted(map(tuple, pipeline.write_clean_languages(spark, root, out).collect()), key=repr)
    second = sorted(map(tuple, pipeline.write_clean_languages(spark, root, out).collect()), key=repr)
    assert first == second and len(first) > 0


def test_csv_round_trip_odd_values(spark, scratch_dir):
    # Made-up repository rows with quotes, commas, spaces, line breaks and NULLs.
    rows = [
        ("a/x", ["C", "Cap'n Proto", 'say "hi"'], [1, None, 3]),
        (" b/y ", [], []),
        ("c/z", None, None),
        ("d,w", ["x\ny", "back\\slash", "both ' and \""], [5, 6, 7]),
    ]
    df = spark.createDataFrame(rows, schemas.CLEAN_LANGUAGES)
    path = os.path.join(scratch_dir, "out")
    write_table(df, path, fmt="csv")
    back = read_result(spark, path, schemas.CLEAN_LANGUAGES).collect()
    ok, why = same_rows([tuple(r) for r in back], rows)
    assert ok, why


def test_result_csv_renders_python_lists(spark, scratch_dir):
    df = spark.createDataFrame([(["C", "C++"], 3), (["Cap'n Proto", "C"], 1)], "language_name array<string>, count bigint")
    write_result(df, scratch_dir, "combos")
    folder = os.path.join(scratch_dir, "combos")
    parts = [os.path.join(folder, p) for p in os.listdir(folder) if p.startswith("part-")]
    text = "".join(open(p).read() for p in parts)
    assert "\"['C', 'C++']\"" in text
    assert "\"[\"\"Cap'n Proto\"\", 'C']\"" in text


def test_reports_are_redone_for_another_date_or_changed_exports(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "exports"), os.path.join(scratch_dir, "out")
    for name in pipeline.TABLES:
        spark.read.parquet(str(data_root() / "odd" / f"{name}.parquet")).write.parquet(f"{source}/{name}.parquet")

    def ranking(report):
        return [tuple(r) for r in spark.read.option("header", True).csv(f"{out}/results/{report}").collect()]

    pipeline.run_all_reports(spark, source, out)
    recent, licenses = ranking("most_active_repos"), ranking("top_5_licenses")
    pipeline.run_all_reports(spark, source, out, as_of=1_400_000_000)
    assert ranking("most_active_repos") != recent
    spark.createDataFrame([(f"new/r{i}", "zlib") for i in range(5000)], "repo_name string, license string").write.mode("append").parquet(
        f"{source}/licenses.parquet"
    )
    pipeline.run_all_reports(spark, source, out)
    assert ranking("most_active_repos") == recent
    assert ranking("top_5_licenses")[0] == ("zlib", "5000") and ranking("top_5_licenses") != licenses


def test_run_all_reports_resumes(spark, scratch_dir):
    root = copy_tables(os.path.join(scratch_dir))
    out = os.path.join(scratch_dir, "reports")
    # A stop in the middle of a write leaves a result folder without its commit marker.
    os.makedirs(os.path.join(out, "results", "main_vs_master"))
    open(os.path.join(out, "results", "main_vs_master", "part-00000-partial.csv"), "w").write("main,mas")
    first = dict(tuple(r) for r in pipeline.run_all_reports(spark, root, out).collect())
    assert len(first) == 11 and first["main_vs_master"] == 1 and first["top_build_tools_used"] == 14
    marker = os.path.join(out, "results", "top_15_languages", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    again = dict(tuple(r) for r in pipeline.run_all_reports(spark, root, out).collect())
    assert again == first
    assert os.path.getmtime(marker) == stamp


def test_ingest_counts_add_up(spark, scratch_dir):
    root = copy_tables(scratch_dir)
    rows = pipeline.ingest_exports(spark, root, os.path.join(scratch_dir, "ingested")).collect()
    assert [r.table_name for r in rows] == list(pipeline.TABLES)
    for r in rows:
        assert r.rows_read == r.rows_written + r.rows_quarantined


def test_merge_commit_exports_idempotent(spark, scratch_dir):
    schema = "commit string, tree string, parent string, author string, committer string, subject string, message string, repo_name string"
    first = spark.createDataFrame([("c1", "t", "[]", None, None, "s", "m", "[a/x]"), ("c2", "t", "[]", None, None, "s", "m", "[b/y]")], schema)
    later = spark.createDataFrame([("c1", "t", "[]", None, None, "s", "m", "[a/x,z/q]")], schema)
    table = os.path.join(scratch_dir, "commits")
    pipeline.merge_commit_export(spark, first, table, "e1")
    once = sorted(map(tuple, pipeline.merged_commits(spark, table).collect()))
    pipeline.merge_commit_export(spark, first, table, "e1")
    assert sorted(map(tuple, pipeline.merged_commits(spark, table).collect())) == once
    pipeline.merge_commit_export(spark, later, table, "e2")
    merged = dict((r.commit, r.repo_names) for r in pipeline.merged_commits(spark, table).collect())
    assert merged == {"c1": ["a/x", "z/q"], "c2": ["b/y"]}


def test_identity_quarantine_written(spark, scratch_dir):
    root = copy_tables(scratch_dir)
    out = os.path.join(scratch_dir, "clean")
    cleaned = pipeline.write_clean_commits(spark, root, f"{out}/commits", f"{out}/quarantine")
    raw = spark.read.parquet(os.path.join(root, "commits.parquet"))
    assert cleaned.count() == raw.count()
    stored = spark.read.parquet(f"{out}/quarantine").count()
    assert stored == cleaning.identity_quarantine(raw).count()


def test_reports_from_csv_exports_match_parquet(spark, scratch_dir):
    odd = str(data_root() / "odd")
    csv_root = os.path.join(scratch_dir, "csv")
    summary = dict(tuple(r) for r in pipeline.test_extract(spark, odd, csv_root, n=400).collect())
    assert set(summary) == set(pipeline.TABLES) and all(v == 400 for v in summary.values())
    parquet_root = os.path.join(scratch_dir, "parquet")
    from codecensus.sources.tables import read_table, table_path

    for t in pipeline.TABLES:
        read_table(spark, csv_root, t, "csv").write.parquet(table_path(parquet_root, t))
    from_csv = pipeline.run_all_reports(spark, csv_root, os.path.join(scratch_dir, "out-csv"), fmt="csv")
    from_parquet = pipeline.run_all_reports(spark, parquet_root, os.path.join(scratch_dir, "out-parquet"))
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_parquet.collect()))
    for name in ("top_15_languages", "most_active_repos", "mul_lang_combinations_C", "top_build_tools_used"):
        a = spark.read.text(os.path.join(scratch_dir, "out-csv", "results", name)).collect()
        b = spark.read.text(os.path.join(scratch_dir, "out-parquet", "results", name)).collect()
        assert a == b, name
    raw_commits = read_table(spark, csv_root, "commits", "csv")
    assert raw_commits.where("message like '%\\n%'").count() > 0


def test_extract_rows_are_unchanged_input_rows(spark, scratch_dir):
    from collections import Counter

    from codecensus.sources.tables import read_table

    odd = str(data_root() / "odd")
    out = os.path.join(scratch_dir, "csv")
    pipeline.test_extract(spark, odd, out, n=500)
    for t in pipeline.TABLES:
        # CSV reads an empty field, quoted or not, as NULL.
        original = Counter(tuple(None if v == "" else v for v in r) for r in read_table(spark, odd, t).collect())
        extract = Counter(map(tuple, read_table(spark, out, t, "csv").collect()))
        assert sum(extract.values()) == 500
        changed = [row for row, n in extract.items() if original[row] < n]
        assert not changed, (t, changed[:2])


def test_write_table_refuses_input_spelled_differently(spark, scratch_dir):
    root = copy_tables(scratch_dir)
    source = os.path.join(root, "commits.parquet")
    before = os.path.getsize(source)
    cleaned = cleaning.clean_commits(spark.read.parquet(source))
    for target in (source + "/", "file://" + source, os.path.relpath(source)):
        with pytest.raises(ValueError):
            write_table(cleaned, target, inputs=(source,))
    assert os.path.getsize(source) == before
