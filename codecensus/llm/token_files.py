"""Token ids in files of word-aligned blocks (Simple-8b).

A file is a Parquet table with one row per block.  A block holds the ids of
consecutive documents in ``words``, unsigned 64-bit little-endian words: the
top four bits of a word select how many ids it packs and how many bits each
takes.  A document starts on a word of its own, and ``offsets`` names it, so
one document can be decoded without the rest of its block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codecensus.llm.encoding import encoder
from codecensus.llm.tables import slices

#: How many ids a word packs by selector, and the bits each has: 60 in all.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
#: Selector of an id of over 60 bits; the word holds its place among the
#: whole ids that follow the last packed word.
ESCAPE = 15
#: Ids that a block gathers before it is closed.
BLOCK_IDS = 1 << 16


def pack_ids(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Encode unsigned 64-bit ``ids`` of documents that end at ``ends``.

    Returns the words, how many of them are packed (whole ids follow those)
    and, per document, the number of the word it starts on.
    Each word takes as many ids as fit; no word crosses the end of a document.
    """
    ids, n = ids.astype(np.uint64), len(ids)
    sizes = np.diff(ends, prepend=0)
    room = np.minimum(np.repeat(ends, sizes) - np.arange(n), COUNTS[0]).astype(np.uint8)
    # Per id the first selector with enough bits, then the same for windows of 1, 2, 4, ... ids.
    windows = [np.zeros(n, dtype=np.uint8)]
    for width in WIDTHS[WIDTHS < int(ids.max(initial=0)).bit_length()]:
        windows[0] += ids >> np.uint64(width) > 0
    while 2 << len(windows) - 1 <= COUNTS[0]:
        last, half = windows[-1], 1 << len(windows) - 1
        windows.append(np.maximum(last[:-half], last[half:]) if len(last) > half else last[:0])
    choice = np.full(n, ESCAPE, dtype=np.uint8)
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[selector])
        window = windows[count.bit_length() - 1]
        begins = max(0, n - count + 1)
        need = np.maximum(window[:begins], window[len(window) - begins :])
        choice[:begins][(need <= selector) & (room[:begins] >= count)] = selector
    steps = np.append(COUNTS, [1, 1]).astype(np.uint8)[choice].tobytes()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, dtype=np.int64)
    chosen = choice[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen[chosen != ESCAPE]):
        own = np.flatnonzero(chosen == selector)
        count, width = COUNTS[selector], WIDTHS[selector]
        parts = ids[starts[own][:, None] + np.arange(count)] << (np.arange(count) * width).astype(np.uint64)
        words[own] |= np.bitwise_or.reduce(parts, axis=1)
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return np.concatenate([words, ids[starts[escaped]]]), len(words), np.searchsorted(starts, ends - sizes)


def unpack_ids(words: np.ndarray, packed: int) -> np.ndarray:
    """Decode the first ``packed`` of ``words``; whole ids follow them."""
    whole, words = words[packed:], words[:packed]
    chosen = (words >> np.uint64(60)).astype(np.int64)
    sizes = np.where(chosen == ESCAPE, 1, COUNTS[np.minimum(chosen, 13)])
    starts = np.cumsum(sizes) - sizes
    ids = np.empty(int(sizes.sum()), dtype=np.uint64)
    for selector in np.unique(chosen):
        own = np.flatnonzero(chosen == selector)
        if selector == ESCAPE:
            ids[starts[own]] = whole[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        count, width = COUNTS[selector], WIDTHS[selector]
        shifts = (np.arange(count) * width).astype(np.uint64)
        ids[starts[own][:, None] + np.arange(count)] = words[own][:, None] >> shifts & np.uint64((1 << int(width)) - 1)
    return ids


def _listed(values: pa.Array) -> pa.Array:
    """One row that lists ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode all texts and write their ids to ``path`` in ascending order of id.

    Files are numbered by ``shard`` and ``first`` counts the ids before a block
    in its file; that order is the order of documents.  Each document ends with
    the id ``end``, so missing and empty texts hold that id alone.  Rows
    without an id come first, and rows that share one lie side by side.
    """
    schema = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("first", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema[doc_id].dataType)),
        *T.StructType.fromDDL("n_tokens array<long>, offsets array<long>, packed long, words binary"),
    ])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, encode = TaskContext.get().partitionId(), encoder(tokenizer).encode
        names, found, first, held = [], [], 0, 0

        def block() -> pa.RecordBatch:
            sizes = np.array([len(x) for x in found], dtype=np.int64)
            words, packed, offsets = pack_ids(np.concatenate(found), np.cumsum(sizes))
            columns = [pa.array([shard]), pa.array([first]), _listed(pa.concat_arrays(names)), _listed(pa.array(sizes)),
                       _listed(pa.array(offsets)), pa.array([packed]), pa.array([words.astype("<u8").tobytes()])]
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for batch in batches:
            for part in slices(batch, "text"):
                for k, text in enumerate(part.column("text").to_pylist()):
                    names.append(part.column("doc_id").slice(k, 1))
                    found.append(encode(text, end))
                    held += len(found[-1])
                    if held >= BLOCK_IDS:
                        yield block()
                        names, found, first, held = [], [], first + held, 0
        if found:
            yield block()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode the files under ``path``: ``doc_id, start, n_tokens, ids_crc32`` and ``ids``.

    ``start`` counts the ids of all documents before, over all files, and the
    checksum covers the decoded ids as 32-bit integers.  ``with_ids=False``
    leaves out the ids themselves.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("shard").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, b) -> a + b)")).alias("size"))
    shards = sizes.select("shard", F.expr(
        "coalesce(sum(size) over (order by shard rows between unbounded preceding and 1 preceding), 0)"
    ).alias("shard_start"))
    schema = T.StructType([
        T.StructField("doc_id", files.schema["doc_ids"].dataType.elementType),
        *T.StructType.fromDDL("start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids),
    ])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                words = np.frombuffer(row.column("words")[0].as_buffer(), dtype="<u8")
                ids = unpack_ids(words, row.column("packed")[0].as_py())
                sizes = np.asarray(row.column("n_tokens")[0].values)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(x.tobytes()) for x in np.split(ids.astype("<u4"), ends[:-1])]
                columns = [row.column("doc_ids").flatten(), pa.array(row.column("start")[0].as_py() + ends - sizes), pa.array(sizes), pa.array(sums)]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array([0, *ends.tolist()], pa.int32()), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    # One row per file: small enough to send to every task.
    placed = files.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("first"))
    return placed.select("doc_ids", "n_tokens", "packed", "words", "start").mapInArrow(documents, schema)
