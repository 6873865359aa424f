"""Documents that hold passages of a benchmark, by a prefix-filtered join of word shingles.

Every window of a benchmark item is a series of overlapping shingles.  It can
only occur where its rarest shingle does, so that one alone is joined with the
documents; what is around it then decides.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codecensus.llm.tables import slices, spread_join, stored

#: Words of a shingle, and benchmark shingles that are looked for in one pass over the documents.
SHINGLE, BLOCK = 5, 500_000
#: Longer words are replaced by their digest, so that a block has a bounded size.
LONG = 64
#: A spot is the position of a shingle's first word plus this for each word of
#: the shingle, so that only shingles of one size have neighbouring spots.
SPOT = 1 << 40

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    words = _WORD.findall((text or "").translate(_LOWER))
    if words and max(map(len, words)) > LONG:
        words = [w if len(w) <= LONG else hashlib.sha256(w.encode()).hexdigest() for w in words]
    return words


def _windows(size: int, schema: T.StructType):
    """Make one row per window of each item, with the hashes of its shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, length, shingles = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = words_of(text)
                for start in range(max(1, len(words) - size + 1) if words else 0):
                    window = words[start : start + size]
                    step = min(SHINGLE, len(window))
                    item.append(i)
                    length.append(len(window))
                    shingles.append([" ".join(window[j : j + step]) for j in range(len(window) - step + 1)])
            hashes = [[xxhash.xxh64_intdigest(s) - (1 << 63) for s in row] for row in shingles]
            columns = [batch.column("item").take(pa.array(item, pa.int64())), pa.array(length, pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(shingles, pa.list_(pa.string())), pa.array(hashes, pa.list_(pa.int64()))], schema.names
            )

    return run


def _places(words: list[str], known: set[str], vocabulary: set[str], sizes: list[int]) -> tuple[list[int], list[int]]:
    """The spots of benchmark shingles in ``words``, ascending, and their hashes."""
    spots, found = [], []
    inside = np.cumsum([0, *(w in vocabulary for w in words)])
    for size in sizes:
        for i in np.flatnonzero(inside[size:] - inside[:-size] == size).tolist():
            shingle = " ".join(words[i : i + size])
            if shingle in known:
                spots.append(size * SPOT + i)
                found.append(xxhash.xxh64_intdigest(shingle) - (1 << 63))
    return spots, found


def _scan(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The ``number`` and words of each text, and where it holds any of ``shingles``."""
    known = {r.shingle for r in shingles.select("shingle").toLocalIterator()}
    vocabulary = {w for s in known for w in s.split(" ")}
    sizes = sorted({s.count(" ") + 1 for s in known})
    shared = docs.sparkSession.sparkContext.broadcast((known, vocabulary, sizes))
    schema = T.StructType([f for f in docs.schema if f.name != "text"] + T.StructType.fromDDL("n_words long, spots array<long>, shingles array<long>").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [words_of(t) for t in part.column("text").to_pylist()]
                places = [_places(words, *shared.value) for words in texts]
                made = [pa.array(map(len, texts), pa.int64()), *(pa.array([p[k] for p in places], pa.list_(pa.int64())) for k in (0, 1))]
                yield pa.RecordBatch.from_arrays([*part.drop_columns("text").columns, *made], schema.names)

    return docs.mapInArrow(run, schema)


def _occurrences(scanned: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Where windows occur: ``number``, ``window``, and the words ``start`` to ``end``."""
    reach = max(1, size - SHINGLE + 1, min(size, SHINGLE - 1))
    tokens = scanned.select("number", "spots", "shingles", F.posexplode("shingles").alias("i", "shingle"))
    # No window has more shingles than this on either side of one of its own.
    first = f"greatest(i - {reach - 1}, 0)"
    tokens = tokens.select(
        "number", "shingle", F.expr("spots[i]").alias("spot"), F.expr(f"i - {first}").alias("i"),
        *[F.expr(f"slice({c}, {first} + 1, {2 * reach - 1})").alias(c) for c in ("spots", "shingles")],
    )
    parts = windows.select("window", "length", "hashes", F.posexplode("hashes").alias("offset", "shingle"))
    ranked = parts.join(tokens.groupBy("shingle").count(), "shingle", "left")
    rarest = ranked.groupBy("window").agg(
        F.min(F.struct("count", "shingle", "offset")).alias("rarest"), F.first("length").alias("length"), F.first("hashes").alias("hashes"),
        F.bool_and(F.col("count").isNotNull()).alias("possible"),
    ).where("possible").select("window", "length", "hashes", "rarest.shingle", "rarest.offset")  # a shingle without texts rules its windows out
    near = spread_join(tokens, stored(rarest.withColumnRenamed("hashes", "wanted"), "rarest"), "shingle", "inner")
    near = near.withColumn("first", F.expr("i - offset")).withColumn("last", F.expr("first + size(wanted) - 1")).where("first >= 0 and last < size(spots)")
    near = near.where("spots[first] = spot - offset and spots[last] = spot - i + last and slice(shingles, first + 1, size(wanted)) = wanted")
    start = F.col("spot") % SPOT - F.col("offset")
    return near.select("number", "window", start.alias("start"), (start + F.col("length")).alias("end"))


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Find passages of ``window`` words that documents share with benchmark items.

    An item with fewer words is one shorter passage; one without words has
    none.  Returns one row per document, repeated rows included: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any shared passage), ``items`` (ids
    of the items with shared passages, as sorted text; items without an id
    count as hits but are not named), ``spans`` (shared passages from first
    word to the word after the last) and ``contaminated``.  Missing texts have
    no words.  Other columns are ignored.

    Documents are read once per block of benchmark shingles.  What is kept of
    them is only where benchmark shingles stand.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    schema = T.StructType.fromDDL("item string, length int, shingles array<string>, hashes array<long>")
    windows = stored(items.mapInArrow(_windows(window, schema), schema), "windows")
    shingles = stored(windows.select(F.explode("shingles").alias("shingle")).distinct(), "shingles")
    windows = windows.groupBy("length", "hashes").agg(F.array_sort(F.collect_set("item")).alias("items"))
    windows = stored(windows.withColumn("window", F.monotonically_increasing_id()), "passages")

    rows = docs.select(F.monotonically_increasing_id().alias("number"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    blocks = max(1, -(-shingles.count() // BLOCK))
    if blocks > 1:  # the numbers must not change between passes
        rows = stored(rows, "texts")
    scanned = stored(_scan(rows, shingles.where(F.pmod(F.xxhash64("shingle"), F.lit(blocks)) == 0)), "scanned")
    hits = scanned.where("size(spots) > 0")
    for block in range(1, blocks):
        hits = hits.union(stored(_scan(rows, shingles.where(F.pmod(F.xxhash64("shingle"), F.lit(blocks)) == block)).where("size(spots) > 0"), "scanned"))
    if blocks > 1:
        hits = hits.groupBy("number").agg(F.array_sort(F.flatten(F.collect_list(F.arrays_zip("spots", "shingles")))).alias("hits"))
        hits = stored(hits.select("number", "hits.spots", "hits.shingles"), "hits")

    found = _occurrences(hits, windows, window).groupBy("number").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"), F.array_sort(F.collect_set("window")).alias("windows")
    )
    found = stored(found, "found")
    # Many documents share the same passages: their items are gathered once.
    alike = found.select("windows").distinct()
    named = alike.select("windows", F.explode("windows").alias("window")).join(windows.select("window", "items"), "window")
    named = named.groupBy("windows").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    found = spread_join(found, named, "windows")
    covered = F.expr("aggregate(spans, named_struct('hit', 0L, 'to', 0L), (a, s) -> named_struct("
                     "'hit', a.hit + greatest(s.end - greatest(s.start, a.to), 0L), 'to', greatest(a.to, s.end)), a -> a.hit)")
    found = found.select("number", "items", "spans", covered.alias("n_hit"))
    return scanned.select("number", "doc_id", "n_words").join(found, "number", "left").select(
        F.col("doc_id").alias(doc_id), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("spans"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
