"""The command line writes a report under its published result name."""

from __future__ import annotations

import os

from codecensus.__main__ import main
from tests.conftest import data_root


def test_report_written_by_name(spark, scratch_dir):
    main(["top_languages", "--root", str(data_root() / "sf0.001"), "--out", scratch_dir])
    folder = os.path.join(scratch_dir, "top_15_languages")
    assert os.path.exists(os.path.join(folder, "_SUCCESS"))
    text = "".join(open(os.path.join(folder, p)).read() for p in os.listdir(folder) if p.startswith("part-"))
    lines = text.splitlines()
    assert lines[0] == "language,count" and len(lines) == 16


def test_language_reports_named_by_language(spark, scratch_dir):
    main(["top_dependencies", "--root", str(data_root() / "sf0.001"), "--out", scratch_dir, "--language", "Java"])
    assert os.path.isdir(os.path.join(scratch_dir, "top_5_dependencies_Java"))


def test_reports_from_csv_exports(spark, scratch_dir):
    from codecensus.plans import pipeline

    csv_root = os.path.join(scratch_dir, "csv")
    pipeline.test_extract(spark, str(data_root() / "sf0.001"), csv_root, n=300)
    out = os.path.join(scratch_dir, "out")
    main(["main_vs_master", "--root", csv_root, "--format", "csv", "--out", out])
    assert os.path.exists(os.path.join(out, "main_vs_master", "_SUCCESS"))
    assert os.path.exists(os.path.join(out, "exports", "files.parquet", "_SUCCESS"))
