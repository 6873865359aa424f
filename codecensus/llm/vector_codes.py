"""Product-quantised vectors by exact integer arithmetic.

Each part of a vector is replaced by the index of the nearest entry of a
codebook.  A Walsh-Hadamard transform of both gathers most of their distance
in few coefficients, so far entries drop out after some of them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.llm.tables import spread_join, stored

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Vectors that are compared at once.
ROWS = 4096
#: Largest whole number that a long column can hold.
LONGEST = (1 << 63) - 1


def compact(rows: np.ndarray) -> np.ndarray:
    """Python's integers as longs, where all squared distances between such rows fit."""
    return rows.astype(np.int64) if np.abs(rows).max(initial=0) < 2**29 // max(1, rows.shape[1]) else rows


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``floor(SCALE * x)``, with zeros after short ones."""
    lengths = np.diff(np.asarray(column.offsets))
    values = np.asarray(column.flatten(), dtype=np.float64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    if np.abs(values).max(initial=0) < 2**16 / width:
        found, whole = np.zeros((len(lengths), width), dtype=np.int64), np.floor(values * SCALE)
    else:  # from 2^53 on a double is whole; below it the product is exact
        found, whole = np.zeros((len(lengths), width), dtype=object), [int(v) * SCALE if abs(v) >= 2**53 else math.floor(v * SCALE) for v in values.tolist()]
    found[row, place] = whole
    return found


def transformed(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of rows padded with zeros, slowest waves first."""
    size = 1 << max(0, (rows.shape[1] - 1).bit_length())
    rows = np.concatenate([rows, np.zeros((len(rows), size - rows.shape[1]), dtype=rows.dtype)], axis=1)
    half = 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        half *= 2
    # The wave with k changes of sign is at the bit-reversed Gray code of k.
    bits = size.bit_length() - 1
    order = [int(f"{k ^ k >> 1:0{bits}b}"[::-1], 2) if bits else 0 for k in range(size)]
    return rows[:, order]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each row, the first of equally near ones, and its squared distance.

    Squared differences of coefficients sum up to the squared distance times
    their number.  An entry is given up once its sum exceeds that of the entry
    which was nearest after the first coefficient.
    """
    a, b = transformed(rows), transformed(entries)
    size = a.shape[1]
    sums = (a[:, :1] - b[None, :, 0]) ** 2
    guess = np.argmin(sums, axis=1)
    bound = ((a - b[guess]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    total = sums[row, entry]
    for k in range(1, size):
        total = total + (a[row, k] - b[entry, k]) ** 2
        near = np.asarray(total <= bound[row], dtype=bool)
        row, entry, total = row[near], entry[near], total[near]
    # The guess itself always stays, so each row has a least sum; pairs are in order of entries.
    starts = np.searchsorted(row, np.arange(len(rows)))
    least = np.minimum.reduceat(total, starts)
    first = np.flatnonzero(np.asarray(total == least[row], dtype=bool))
    first = first[np.unique(row[first], return_index=True)[1]]
    return entry[first], least // size


def _cut(rows: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.split(rows, parts, axis=1)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def _moved(vectors: DataFrame, books: list[np.ndarray], width: int) -> list[np.ndarray]:
    """Each entry replaced by the mean of the parts nearest to it, rounded down."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(b), b.shape[1] + 1), dtype=object) for b in books]
        for batch in _batches(batches):
            for part, book, own in zip(_cut(whole_numbers(batch.column("embedding"), width), len(books)), books, total):
                code, _ = nearest(part, book)
                for entry in np.unique(code).tolist():
                    chosen = part[code == entry]
                    own[entry] += np.array([len(chosen), *chosen.sum(axis=0).tolist()], dtype=object)
        found = [(p, e, [str(v) for v in row]) for p, own in enumerate(total) for e, row in enumerate(own) if row[0]]
        yield pa.RecordBatch.from_pylist([{"part": p, "entry": e, "sums": s} for p, e, s in found], pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("sums", pa.list_(pa.string()))]))

    def add(rows: pa.Table) -> pa.Table:
        whole = [str(sum(map(int, column))) for column in zip(*rows.column("sums").to_pylist())]
        return pa.table({"part": rows.column("part")[:1], "entry": rows.column("entry")[:1], "sums": pa.array([whole])})

    # One row per entry and task is left to add up, and one per entry reaches the driver.
    columns = "part int, entry int, sums array<string>"
    moved = [b.astype(object) for b in books]
    for r in vectors.select("embedding").mapInArrow(sums, columns).groupBy("part", "entry").applyInArrow(add, columns).collect():
        count, *rest = map(int, r.sums)
        moved[r.part][r.entry] = [v // count for v in rest]
    return [compact(b) for b in moved]


def encode_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label"
) -> DataFrame:
    """Compress vectors to one codebook index per part.

    Components become whole numbers, ``floor(4096 * x)``.  Codebooks start as
    the parts of the ``entries`` smallest ids; each of ``rounds`` moves every
    entry to the mean, rounded down, of the parts nearest to it.  Entries that
    are nearest to none stay.

    Returns ``vec_id``, ``code`` (two hexadecimal digits a part), ``error``
    (squared distance to the entries), ``label_error`` (its sum over the
    label; rows without one count together) and ``codebooks_sha256``, for
    each row whose vector is neither missing nor holds missing or non-finite
    numbers.  Vectors shorter than the longest, or than a multiple of
    ``parts``, end in zeros.  Errors too large for a long are NULL.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(embedding).cast("array<double>").alias("embedding"))
    rows = rows.where("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    width = -(-max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts) * parts
    seeds = rows.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    books = _cut(whole_numbers(pa.array([r.embedding for r in seeds], pa.list_(pa.float64())), width), parts)
    for _ in range(rounds if seeds else 0):
        books = _moved(rows, books, width)
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel().tolist()).encode()).hexdigest()

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            found = [nearest(p, b) for p, b in zip(_cut(whole_numbers(batch.column("embedding"), width), parts), books)]
            code = ["".join(f"{e:02x}" for e in row) for row in zip(*(c.tolist() for c, _ in found))]
            error = [e if e <= LONGEST else None for e in map(sum, zip(*(d.tolist() for _, d in found)))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()), pa.array(error, pa.int64())], ["vec_id", "label", "code", "error"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    coded = stored(rows.mapInArrow(codes, f"vec_id {id_type}, label string, code string, error long"), "codes")
    coded = coded.select("vec_id", F.coalesce(F.concat(F.lit("="), "label"), F.lit("")).alias("group"), "code", "error")
    sums = coded.groupBy("group").agg(F.when(F.count("error") == F.count("*"), F.try_sum("error")).alias("label_error"))
    found = spread_join(coded, sums, "group").withColumn("codebooks_sha256", F.lit(digest))
    return found.select(F.col("vec_id").alias(vec_id), "code", "error", "label_error", "codebooks_sha256")
