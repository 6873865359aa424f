"""Reading CSV files by several tasks, whatever their cells hold."""

from __future__ import annotations

import os
import random

import pytest

from codecensus.sources.csv_records import read_csv

PIECES = ["a", ",", '"', "\n", "\r", "\r\n", "\\", "\t", " ", "é", "﻿", '""', '\\"', "'", "x" * 30, "\n\n", " ", "\x0b", "\x85", "\0", "#"]


def as_line(row):
    cells = ["" if v is None else '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\n\r') else v for v in row]
    return ",".join(cells)


def write(folder, rows, end="\n", files=1):
    os.makedirs(folder)
    for k in range(files):
        with open(f"{folder}/{k}.csv", "w", newline="", encoding="utf-8") as out:
            out.write(end.join(["id,b,c,d", *map(as_line, rows[k::files])]) + end * (k % 2))


@pytest.fixture()
def small_splits(spark):
    """Files are cut every 20 kB."""
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1000"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_any_text_is_read_back_from_parts_of_files(spark, scratch_dir, small_splits, end):
    draw = random.Random(1)

    def cell():
        return "".join(draw.choice(PIECES) for _ in range(draw.randrange(10))) or None

    rows = [(str(i), cell(), cell(), cell()) for i in range(4000)] + [("long", "y\n" * 40_000, None, '"\n' * 30_000)] * 2
    write(f"{scratch_dir}/t", rows, end, files=2)
    assert sorted(map(repr, map(tuple, read_csv(spark, f"{scratch_dir}/t").collect()))) == sorted(map(repr, rows))


def test_cells_with_line_breaks_are_read_without_shuffling_the_text(spark, scratch_dir, small_splits):
    """Each part of a file is many chunks here, which begin inside and outside quotes."""
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    rows = [(str(i), "x\n" * (i % 20), None, '"\n,' * (i % 3) + "y") for i in range(3000)]
    write(f"{scratch_dir}/t", rows, files=2)
    kept = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        table = read_csv(spark, f"{scratch_dir}/t")
        plan = table._jdf.queryExecution().executedPlan().toString()
        found = sorted(map(repr, map(tuple, table.collect())))
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert found == sorted(repr((a, b or None, c, d)) for a, b, c, d in rows)
    assert "hashpartitioning(file" in plan and "hashpartitioning(chunk" not in plan


def test_a_file_without_line_breaks_in_cells_is_read_where_it_is(spark, scratch_dir, small_splits):
    rows = [(str(i), 'a "quoted, cell"', None, "é") for i in range(5000)]
    write(f"{scratch_dir}/t", rows)
    table = read_csv(spark, f"{scratch_dir}/t")
    assert all("/t/" in name for name in table.inputFiles())
    assert table.rdd.getNumPartitions() > 5
    assert sorted(map(tuple, table.collect())) == sorted(rows)


def test_short_and_long_records_and_blank_lines(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/t")
    with open(f"{scratch_dir}/t/0.csv", "w") as out:
        out.write('id,b\n1\n\n2,"x\ny",more\n\n3,"open\nend')
    assert [tuple(r) for r in read_csv(spark, f"{scratch_dir}/t").orderBy("id").collect()] == [("1", None), ("2", "x\ny"), ("3", "open\nend")]
