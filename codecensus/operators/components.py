"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.session import checkpoint_root


def _pairs(links: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """One row ``(a, b)`` per link for each given pair of its columns."""
    rows = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ends])
    return links.select(F.explode(rows).alias("pair")).select("pair.a", "pair.b")


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every ``a``, with a second join key.

    The extra key is a function of ``a``.  It keeps the join from reusing the
    aggregate's partitioning, so both sides are shuffled for the join and
    adaptive execution can split the rows of a node with very many edges.
    """
    return links.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.xxhash64("a").alias("node_hash"), "least"
    )


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest node next to it.

    ``small`` moves the neighbours below the node (and the node itself), else
    those above it.
    """
    least = _nearest(links.where("b < a") if small else links)
    moved = (links.where("b < a") if small else links.where("b > a")).withColumn("a_hash", F.xxhash64("a"))
    joined = moved.join(least, (F.col("a") == F.col("node")) & (F.col("a_hash") == F.col("node_hash")))
    root = F.least("a", "least")
    hung = joined.select(F.col("b").alias("a"), root.alias("b"))
    if small:
        hung = hung.union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return hung.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Name every node of ``edges`` by the smallest node it can reach.

    ``edges`` has two columns of one sortable type, in any direction; edges
    with a NULL end and loops are ignored.  Returns ``(node, component)`` for
    all nodes of an edge between two different nodes.

    Large-star and small-star steps alternate: each replaces edges by edges to
    a smaller node of the same component until every component is one star.
    Chains of any order shrink by a constant factor or more per round, so
    rounds grow with the logarithm of the longest path.  Each round ends in a
    checkpoint, so a lost executor repeats one round at most.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns[:2]
    star = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.isnull(a).alias("x"), F.isnull(b).alias("y"))
    star = star.where("a != b and not x and not y").select("a", "b").distinct().checkpoint()
    state = None
    while True:
        both = _pairs(star, ("a", "b"), ("b", "a"))
        star = _star(_star(both, small=False), small=True).checkpoint()
        before, state = state, star.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("b", "a"))
        ).first()
        if state == before:
            break
    return _pairs(star, ("a", "b"), ("b", "b")).distinct().toDF("node", "component")
