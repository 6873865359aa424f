"""Near-duplicate embeddings by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codecensus.llm.tables import spread_join, stored
from codecensus.operators.components import connected_components

#: Hash tables, rotations that make one table's key, and buckets a vector
#: enters per table.  Pairs at cosine 0.98 share a bucket almost surely.
TABLES, ROTATIONS, PROBES = 6, 3, 3
#: Rows of a bucket that are compared in one block; larger buckets are
#: compared block by block.
BLOCK = 1024


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, whose length is a power of two."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        half *= 2
    return rows / np.sqrt(size)


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The buckets of each unit vector: an array of (vector, table, probe).

    A rotation is three rounds of random sign flips and a Hadamard transform;
    its hash is the axis nearest the rotated vector.  The further probes
    replace nearest axes by next ones where that costs least.
    """
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (TABLES, ROTATIONS, 3, size))
    start = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    options = [o for o in product(range(min(3, size)), repeat=ROTATIONS) if np.count_nonzero(o) <= 2]
    found = []
    for table in signs:
        key, cost = np.zeros((len(vectors), len(options)), dtype=np.int64), np.zeros((len(vectors), len(options)))
        for k, rounds in enumerate(table):
            turned = start
            for flips in rounds:
                turned = hadamard(turned * flips)
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :3]
            near = np.take_along_axis(turned, axes, axis=1)
            chosen = [o[k] for o in options]
            key = key * (2 * size) + (axes * 2 + (near < 0))[:, chosen]
            cost += ((np.abs(near[:, :1]) - np.abs(near)) ** 2)[:, chosen]
        best = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
        found.append(np.take_along_axis(key, best, axis=1))
    return np.stack(found, axis=1)


def unit_rows(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows of length one in double precision, padded with zeros."""
    rows = [np.asarray(v.values, dtype=np.float64) for v in column]
    matrix = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, row in enumerate(rows):
        row = row / np.abs(row).max()
        matrix[i, : len(row)] = row / np.linalg.norm(row)
    return matrix


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.asarray(batch.column("size"))
        keys = np.zeros((len(sizes), TABLES, PROBES), dtype=np.int64)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            keys[own] = buckets(unit_rows(batch.column("embedding").take(pa.array(own))))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.reshape(len(sizes), -1).tolist(), pa.list_(pa.int64()))], [*batch.schema.names, "keys"])


def _near_pairs(rows: pa.Table, group: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in one group that reach ``threshold``, each in its first common bucket only."""
    vectors, block = unit_rows(rows.column("embedding").combine_chunks()), np.asarray(rows.column("block"))
    same = np.asarray(rows.column("low")) == np.asarray(rows.column("high"))
    table, key = np.asarray(rows.column("table")), np.asarray(rows.column("key"))
    keys = np.asarray(rows.column("keys").combine_chunks().flatten()).reshape(len(rows), TABLES, PROBES)
    firsts, seconds = [], []
    left = np.arange(len(rows))
    for gap in range(1, len(rows)):
        left = left[left + gap < len(rows)]
        left = left[group[left] == group[left + gap]]
        if not len(left):
            break
        right = left + gap
        near = (same[left] | (block[left] != block[right])) & (np.einsum("ij,ij->i", vectors[left], vectors[right]) >= threshold)
        firsts.append(left[near])
        seconds.append(right[near])
    a, b = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (firsts, seconds))
    for t in range(TABLES):
        ours = keys[a, t][:, :, None]
        shared = ours == keys[b, t][:, None, :]
        before = (t < table[a])[:, None, None] | (t == table[a])[:, None, None] & (ours < key[a][:, None, None])
        first = ~(shared & before).any(axis=(1, 2))
        a, b = a[first], b[first]
    return a, b


def _linked(rows: pa.Table, group: np.ndarray, threshold: float) -> pa.RecordBatch:
    """Per row with a near one: the vectors it links to, and one row its links lead to."""
    a, b = _near_pairs(rows, group, threshold)
    copies, node = np.asarray(rows.column("copies")), np.asarray(rows.column("node"))
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    root, before = np.arange(len(rows)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
    own = np.unique(np.concatenate([a, b]))
    return pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[root[own]]), pa.array(links[own].astype(np.int64))], ["node", "root", "links"])


def near_vectors(
    vectors: DataFrame, threshold: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label"
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links``, the number
    of other rows linked directly, ``component_id``, the smallest id reachable
    by links, and ``kept``, whether that is the row's own.  Rows without an id
    or label, and vectors that are null, empty, zero or hold null or
    non-finite numbers, link with nothing; so do vectors of unlike length.

    Equal vectors are one node with a count, so copies are never paired.  Nodes
    meet in hash buckets and are compared there in double precision; a large
    bucket is divided into blocks that are compared pairwise in separate
    groups.  Only sums and one link per node leave a group, never its pairs.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"), F.col(label).alias("label"))
    sound = "exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    valid = rows.where("vec_id is not null and label is not null").where(sound)
    nodes = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "vectors")

    hashed = nodes.select("label", F.size("embedding").alias("size"), "node", "copies", "embedding")
    hashed = stored(hashed.mapInArrow(_hashes, T.StructType([*hashed.schema.fields, T.StructField("keys", T.ArrayType(T.LongType()))])), "hashes")
    places = hashed.select("node", F.posexplode("keys").alias("place", "key"), "label", "size").withColumn("table", F.floor(F.col("place") / PROBES))
    places = places.select("node", "table", "key", F.xxhash64("label", "size", "table", "key").alias("bucket"))
    # Most vectors are alone in their buckets.  Only the others are sent to be compared.
    met = places.groupBy("bucket").count().where("count > 1").select("bucket", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    entries = places.join(stored(met, "met"), "bucket").drop("bucket").join(hashed, "node")
    entries = entries.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    entries = entries.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    group = ["label", "size", "table", "key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            number = _numbered(held, group)
            last = int(np.searchsorted(number, number[-1])) if len(number) else 0
            if last:
                yield _linked(held.slice(0, last), number[:last], threshold)
                held = held.slice(last)
        if held is not None and len(held):
            yield _linked(held, np.zeros(len(held), dtype=np.int64), threshold)

    links = stored(entries.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "node long, root long, links long"), "links")
    groups = connected_components(links.select("node", "root"))
    found = nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
    found = stored(found.select("label", "embedding", "first", "copies", "links", F.coalesce("component", "node").alias("component")), "linked")
    least = found.groupBy("component").agg(F.min("first").alias("component_id"))
    found = spread_join(found, least, "component").select(
        "label", "embedding", F.xxhash64("label", "embedding").alias("hash"), "component_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    named = rows.withColumn("hash", F.when(F.col("vec_id").isNotNull(), F.xxhash64("label", "embedding"))).join(found, ["hash", "label", "embedding"], "left")
    return named.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.expr("vec_id <=> component_id"))


def _numbered(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Number the runs of rows that agree in ``columns``."""
    changed = np.zeros(len(rows), dtype=bool)
    for name in columns:
        values = np.asarray(rows.column(name))
        changed[1:] |= values[1:] != values[:-1]
    return np.cumsum(changed)
