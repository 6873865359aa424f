"""Merkle trees over a table, with a proof for every row.

A tree's nodes are cut into aligned blocks of ``FANOUT ** LEVELS``.  Each
block holds a level as one string of hexadecimal digests, so parents are
digests of its fixed-width substrings.  The blocks' own nodes are the leaves
of the next, much smaller round.  No task ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codecensus.llm.tables import stored

#: Nodes that one parent covers, characters of a digest, and levels of a block.
FANOUT, DIGEST, LEVELS = 8, 64, 3
BLOCK, RUN = FANOUT**LEVELS, FANOUT * DIGEST

PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: str | Column) -> Column:
    """The SHA-256 of a row's values: each as its UTF-8 length, a colon and itself, ``-`` if missing."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(path: Column) -> Column:
    """The SHA-256 of all siblings along a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings along its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the position of a node in its tree from 0, and ``size``, the nodes of the tree.

    Nodes are sorted by ranges over all tasks.  A table with one row per range
    and tree carries the nodes of earlier ranges.
    """
    placed = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The upper bits of these numbers are the range, the lower ones count its rows.
    placed = stored(placed.withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)), "ranks")
    parts = placed.groupBy("range", F.col("tree").alias("of")).agg(F.min("at").alias("first"), F.count("*").alias("nodes")).select(
        "range", "of", F.expr("sum(nodes) over (partition by of)").alias("size"),
        F.expr("first - sum(nodes) over (partition by of order by range) + nodes").alias("start"),
    )
    found = placed.join(parts.withColumnRenamed("range", "within"), (F.col("range") == F.col("within")) & F.col("tree").eqNullSafe(F.col("of")))
    return found.select(*nodes.columns, (F.col("at") - F.col("start")).alias("place"), "size")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes, with its levels as strings of digests."""
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members")
    ).withColumn("level0", F.array_join("members.digest", ""))
    for k in range(LEVELS):
        runs = f"transform(sequence(0, (length(level{k}) - 1) div {RUN}), r -> substring(level{k}, int(r * {RUN} + 1), {RUN}))"
        parents = F.expr(f"array_join(transform({runs}, run -> sha2(run, 256)), '')")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("size") > FANOUT**k, parents).otherwise(F.col(f"level{k}")))
    return stored(blocks.withColumnRenamed(f"level{LEVELS}", "top"), "blocks")


def _siblings(level: int, place: str) -> str:
    """SQL for the digests left and right of a node in its run; NULL where its tree has no other node on that level."""
    run = f"substring(level{level}, int(({place} div {FANOUT}) * {RUN} + 1), {RUN})"
    left = f"substring({run}, 1, int(({place} % {FANOUT}) * {DIGEST}))"
    right = f"substring({run}, int(({place} % {FANOUT} + 1) * {DIGEST} + 1))"
    return f"if(size > {FANOUT**level}, struct({left} as left, {right} as right), null)"


def _members(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of all blocks with their paths; ``above`` has the path of each block's top node."""
    above = above.select(F.col("tree").alias("of"), F.col("place").alias("within"), "subroot", "root", F.col("path").alias("above"))
    runs = blocks.join(above, (F.col("block") == F.col("within")) & F.col("tree").eqNullSafe(F.col("of")))
    # One row per lowest run first: its members share all that lies above them.
    runs = runs.withColumn("run", F.explode(F.expr(f"sequence(0, (size(members) - 1) div {FANOUT})")))
    steps = ", ".join(_siblings(k, f"(run div {FANOUT ** (k - 1)})") for k in range(1, LEVELS))
    runs = runs.select(
        "tree", "size", "subroot", "root", F.expr(f"concat(filter(array({steps}), s -> s is not null), above)").alias("above"),
        F.expr(f"substring(level0, int(run * {RUN} + 1), {RUN})").alias("level0"),
        F.posexplode(F.expr(f"slice(members, int(run * {FANOUT} + 1), {FANOUT})")).alias("at", "member"),
    )
    path = F.expr(f"concat(filter(array({_siblings(0, 'at')}), s -> s is not null), above)").alias("path")
    return runs.select("tree", "member.*", "subroot", "root", path)


def _proved(nodes: DataFrame, joined: bool) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to the nodes of each tree, whose roots form one more tree if ``joined``."""
    rounds = [_blocks(nodes)]
    while not rounds[-1].where(F.col("size") > BLOCK).isEmpty():
        tops = rounds[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"))
        rounds.append(_blocks(tops.withColumn("row", F.lit(0))))
    roots = rounds[-1].select("tree", "top")
    if joined:
        leaves = _ranked(roots.select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("row"), F.col("top").alias("digest")), "row")
        above = _proved(leaves, joined=False).select(F.col("row").alias("tree"), F.lit(0).alias("place"), F.col("digest").alias("subroot"), "root", "path")
    else:
        above = roots.select("tree", F.lit(0).alias("place"), F.col("top").alias("subroot"), F.col("top").alias("root"), F.array().cast(PATH).alias("path"))
    for blocks in reversed(rounds):
        above = _members(blocks, above)
    return above


def manifest(
    rows: DataFrame,
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    tree: str = "lang",
    order: str = "doc_id",
    received: dict[str, str] | None = None,
) -> DataFrame:
    """Prove each row of a table: one Merkle tree per value of ``tree`` and one over their roots.

    Leaves digest the values of ``columns`` and stand in ascending ``order``
    (missing first, ties by digest).  Every eight nodes of a level have a
    parent, the last ones too if they are fewer, until one node is left.
    Trees are ordered by value, missing first.

    Returns one row per row of ``rows``, repeated ones included: ``order``,
    ``leaf``, ``subroot``, ``root``, ``path`` (the siblings left and right of
    it on each level), ``folded_root`` and ``verified``.  The folded root
    follows from the path and the row as received, in which ``received`` names
    columns that stand for others, such as a text read back from a copy.  The
    row is verified if that is the root.  Other columns are ignored, and an
    empty table gives no rows.
    """
    read = [(received or {}).get(c, c) for c in columns]
    leaves = rows.select(F.col(tree).cast("string").alias("tree"), F.col(order).alias("key"), row_digest(*columns).alias("digest"), row_digest(*read).alias("again"))
    # The row number keeps the order of equal rows fixed when a task is repeated.
    leaves = stored(leaves.withColumn("again", F.expr("nullif(again, digest)")).withColumn("number", F.monotonically_increasing_id()), "leaves")
    nodes = _ranked(leaves, "key", "digest", "number").select("tree", "place", "size", "digest", F.struct("key", "again").alias("row"))
    found = _proved(nodes, joined=True).withColumn("folded_root", folded(F.coalesce("row.again", "digest"), F.col("path")))
    return found.select(F.col("row.key").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
