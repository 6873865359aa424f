"""Steps that several corpus operators share: stored tables, text columns
computed in Arrow batches, distributed running totals and spread joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codecensus.session import work_dir

#: Bytes of text that a Python worker handles at once (one text may be longer).
TEXT_BYTES = 1 << 22


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor repeats none of the work before.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``TEXT_BYTES`` each in ``column``."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    piece = np.cumsum(sizes) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(piece)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_columns(
    docs: DataFrame, keep: list[str], text: str, make: Callable[[list], dict[str, object]], columns: str
) -> DataFrame:
    """The ``keep`` columns and those that ``make`` computes from each text.

    ``make`` gets a list of texts (None where missing) and returns one value
    per text for every name in ``columns``, a DDL list.  Rows stay one to one.
    """
    added = T.StructType.fromDDL(columns)
    schema = T.StructType([docs.schema[c] for c in keep] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                made = make(part.column("_text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(keep))] + [pa.array(made[f.name]) for f in added], schema.names
                )

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)


def running_totals(rows: DataFrame, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows that come earlier in ``order``.

    Rows are sorted by ranges over all tasks; each task sums its own range,
    and a table with one row per range carries the sums of earlier ranges.
    """
    schema = T.StructType(rows.schema.fields + [T.StructField("_range", T.LongType()), T.StructField("_sum", T.LongType())])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        at, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            values = np.asarray(batch.column(value), dtype=np.int64)
            ends = total + np.cumsum(values)
            if len(ends):
                total = int(ends[-1])
            ranges = np.full(len(values), at, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranges), pa.array(ends - values)], schema.names)

    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(sums, schema), "ranges")
    ranges = placed.groupBy("_range").agg(F.sum(value).alias("_size")).select(
        "_range",
        F.expr("coalesce(sum(_size) over (order by _range rows between unbounded preceding and 1 preceding), 0)").alias("_start"),
    )
    # As many rows as the sort had ranges: small enough to send to every task.
    joined = placed.join(F.broadcast(ranges), "_range")
    return joined.select(*rows.columns, (F.col("_sum") + F.col("_start")).alias("before"))


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on ``key`` so that a key holding very many rows of ``left`` can be split.

    A second key computed from the first keeps Spark from reusing a partitioning
    by ``key``: both sides are shuffled for the join itself, which is what
    adaptive execution needs to divide a large partition over several tasks.
    """
    return left.withColumn("_spread", F.xxhash64(key)).join(
        right.withColumn("_spread", F.xxhash64(key)), [key, "_spread"], how
    ).drop("_spread")


def content_key(*columns: str) -> Column:
    """128 bits of hash of a row's id and text (and more): rows that share them are the same document recorded again."""
    return F.unhex(F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(i), *columns)), 16, "0") for i in (1, 2)]))


def take_documents(docs: DataFrame, chosen: DataFrame, *identity: str) -> DataFrame:
    """The documents named in ``chosen``, with all columns of ``docs``, as often as it says.

    ``chosen`` holds ``document``, the ``content_key`` of the ``identity``
    columns, ``times``, how many rows of ``docs`` share it, and ``copies``, how
    many are wanted.  Where several rows share a document, one stands for all.
    """
    rows = docs.select(F.struct("*").alias("row"), content_key(*identity).alias("document"))
    once = rows.join(chosen.where("times = 1"), "document")
    again = rows.join(chosen.where("times > 1"), "document").dropDuplicates(["document"])
    return once.unionByName(again).select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")
