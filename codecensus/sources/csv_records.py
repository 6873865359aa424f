"""Reading CSV exports in parallel, whatever their cells hold.

A quoted cell may hold line breaks, so where a record begins depends on all
the text before it.  Spark's own reader then gives a whole file to one task.
Here files are cut into chunks of lines.  Whether a chunk begins inside quotes
follows from the number of quotes in the chunks before it, and each chunk is
then cut into records on its own.  Only records that cross from one chunk to
the next are put together afterwards.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codecensus.session import work_dir

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Stands for line breaks between records; no text from a file can hold it.
BETWEEN = "\ud800"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def _has_broken_cells(spark: SparkSession, path: str) -> bool:
    """Whether a cell may hold what Spark's reader takes for a line break or leaves out.

    A line that ends inside a cell has an odd number of quotes.
    """
    value = F.col("value")
    quotes = F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"'), F.lit("")))
    return not _lines(spark, path).where((quotes % 2 == 1) | value.contains("\r") | value.contains("\0")).isEmpty()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join consecutive lines of one part of a file.

    ``head`` marks the start of a file and ``odd`` an odd number of quotes;
    ``turned`` tells of such a number in the same part before the chunk.
    """
    before, turned = None, 0
    for batch in batches:
        file, block = (np.asarray(batch.column(c)) for c in ("file", "block"))
        cuts = [0, *(np.flatnonzero((np.diff(file) != 0) | (np.diff(block) != 0)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end == start:
                continue
            split = (file[start], block[start])
            value = batch.column("value").slice(start, end - start)
            text = pc.binary_join(pa.array([value.to_pylist()], pa.list_(pa.string())), "\n")
            odd = pc.sum(pc.count_substring(value, '"')).as_py() % 2
            turned = turned if split == before else 0
            marks = {"head": [split != before and split[1] == 0], "turned": [turned == 1], "odd": [odd]}
            yield pa.RecordBatch.from_pydict({"file": [split[0]], "block": [split[1]], **marks, "text": text})
            before, turned = split, (turned + odd) % 2


def _cut(text: str, head: bool, inside: bool) -> tuple[list[str], list[str], list[str]]:
    """The end of a record begun before a chunk, its whole records, and the start of one that goes on after it."""
    parts = text.split('"')
    outside = slice(int(inside), None, 2)
    parts[outside] = [p.replace("\n", BETWEEN) for p in parts[outside]]
    records = '"'.join(parts).split(BETWEEN)
    first = [records.pop(0)] if inside else []
    last = [records.pop()] if (len(parts) - 1 + inside) % 2 and records else []
    return first, records[int(head) :], last


def _cells(records: list[str], columns: int) -> pa.RecordBatch:
    """The cells of records; missing ones are NULL and further ones left out."""
    csv.field_size_limit(sys.maxsize)
    rows = [next(csv.reader([r.removesuffix("\r")])) for r in records if r not in ("", "\r")]
    rows = [row if len(row) == columns else (row + [None] * columns)[:columns] for row in rows]
    return pa.RecordBatch.from_arrays([pa.array([row[i] or None for row in rows], pa.string()) for i in range(columns)], [str(i) for i in range(columns)])


def _whole(columns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in zip(*(batch.column(c).to_pylist() for c in ("text", "head", "inside"))):
                yield _cells(_cut(*chunk)[1], columns)

    return run


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of records that cross chunks; ``begins`` tells starts from what follows."""
    for batch in batches:
        for row in batch.to_pylist():
            first, _, last = _cut(row["text"], row["head"], row["inside"])
            place = {c: row[c] for c in ("file", "block", "chunk")}
            found = [place | {"begins": False, "piece": p} for p in first] + [place | {"begins": True, "piece": p} for p in last]
            if found:
                yield pa.RecordBatch.from_pylist(found)


def _joined(pieces: DataFrame) -> DataFrame:
    """Records put together from their pieces in neighbouring chunks."""
    number = F.expr("count_if(begins) over (partition by file order by block, chunk, begins)")
    whole = pieces.withColumn("number", number).groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("block", "chunk", "piece"))).alias("pieces")
    )
    return whole.select(F.array_join("pieces.piece", "\n").alias("text"))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header line as text columns, each file by many tasks.

    Cells with commas, quotes or line breaks are quoted, and quotes inside
    them doubled; backslashes are plain characters.  Every other character is
    kept as it is, and an empty cell, quoted or not, is NULL.  Lines end with a line feed or
    with a carriage return and a line feed.  The header holds no line breaks.

    Files without line breaks in cells are read where they are.  Others are
    first copied in chunks to the session's checkpoint folder.
    """
    plain = spark.read.options(**CSV_OPTIONS, recursiveFileLookup=True).csv(path)
    if not plain.columns or not _has_broken_cells(spark, path):
        return plain
    lines = _lines(spark, path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    # Parts of files need not be the same when read again, so chunks are stored.
    stored = work_dir(spark, "csv-chunks")
    chunks = lines.mapInArrow(_chunks, "file long, block long, head boolean, turned boolean, odd long, text string")
    chunks.withColumn("chunk", F.monotonically_increasing_id()).write.parquet(stored)
    chunks = spark.read.parquet(stored)
    # Whether a part of a file begins inside quotes is one row for each part, so no text is shuffled to tell.
    parts = chunks.groupBy("file", "block").agg(F.sum("odd").alias("odd"))
    odd_before = "coalesce(sum(odd) over (partition by file order by block rows between unbounded preceding and 1 preceding), 0)"
    parts = parts.select("file", "block", F.expr(f"{odd_before} % 2 = 1").alias("quoted"))
    inside = (F.col("quoted") != F.col("turned")).alias("inside")
    chunks = chunks.join(F.broadcast(parts), ["file", "block"]).select("file", "block", "chunk", "head", "odd", inside, "text")

    width = len(plain.columns)
    cells = ", ".join(f"`{i}` string" for i in range(width))
    crossing = _joined(chunks.where("inside or odd = 1").mapInArrow(_pieces, "file long, block long, chunk long, begins boolean, piece string"))
    crossing = crossing.mapInArrow(lambda batches: (_cells(b.column(0).to_pylist(), width) for b in batches), cells)
    return chunks.mapInArrow(_whole(width), cells).union(crossing).toDF(*plain.columns)
