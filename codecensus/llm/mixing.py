"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codecensus.llm.tables import content_key, running_totals, spread_join, stored, take_documents

#: Random offsets that are tried per source; the one nearest the target is used.
OFFSETS = 32
#: Documents above an eighth of their source's target are taken first, then
#: those above a 64th, then the others.
STEPS = (8, 64, None)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Share the words of all sources by weight: adds ``target`` and ``rate`` per source.

    ``sources`` holds ``source`` and ``source_size``; the rate is the expected
    number of copies of each document.  Sources in code-point order,
    a missing name last, take the weights in turn.  No target exceeds ``most``
    times its source; the excess is shared among the others by weight until
    none is above.  So each target is the lesser of its cap and a common level
    times its weight, and the level follows from sums over sources sorted by
    the level at which they reach their cap.
    """
    by_name, by_cap = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full_at", "place")
    capped = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(w) for w in weights])
    levels = (
        sources.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(turn, (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(most))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(capped), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(capped), F.lit(0)))
        .withColumn("level", F.col("left") / F.col("sharing"))
    )
    # The first source, by cap, that the level does not fill settles it.
    open_at = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))
    level = F.min(open_at).over(everything)["level"]
    target = F.least("cap", F.col("weight") * F.coalesce(level, F.lit(0.0)))
    return levels.select(*sources.columns, target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )


def _copies(offset: Column) -> Column:
    """Integers that the running sum of expected copies crosses at a document."""
    start = F.col("rate") * F.col("place") + offset
    return F.floor(start + F.col("rate")) - F.floor(start)


def _with_copies(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``copies`` to documents with a ``rate``, using the offset whose words come nearest ``rate`` times all of them."""
    draws = [(F.pmod(F.xxhash64("key", F.lit(seed), F.lit(i)), F.lit(1 << 20)) / (1 << 20)) for i in range(OFFSETS)]
    missed = rows.groupBy("key").agg(*[F.abs(F.sum(F.col("size") * (_copies(d) - F.col("rate")))).alias(f"m{i}") for i, d in enumerate(draws)])
    best = F.least(*[F.struct(F.col(f"m{i}").alias("missed"), d.alias("offset")) for i, d in enumerate(draws)])["offset"]
    return spread_join(rows, missed.select("key", best.alias("offset")), "key", "inner").withColumn("copies", _copies(F.col("offset")))


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 7,
) -> DataFrame:
    """Decide how often each document enters a mix that meets its source's target.

    Returns per row ``doc_id, size, source_size, target, taken, copies`` and
    ``document``, a hash of id, text and source.  Sizes count words between white
    space; a missing text has none, and a missing source is a source.

    Each source's documents are put in order of size and the expected copies
    are summed along it; after one random offset, a document is taken once for
    every integer that its share crosses.  The longest documents are taken
    first, and the rate of the others follows from what is left of the target.
    So the words taken differ from it by less than a short document, where
    short ones hold words enough.
    Offsets are the best of a few drawn from ``seed``, so reruns agree.
    """
    sizes = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
            content_key(doc_id, text, source).alias("document"),
        ).withColumn("one", F.lit(1).cast("long")).withColumn("longer", -F.col("size")),
        "sizes",
    )
    placed = stored(running_totals(sizes, ["source", "longer", "doc_id", "document"], "one"), "mix_order")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("first"))
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    targets = stored(source_targets(sources, weights, most).select(key, "source_size", "first", "target", "rate"), "targets")
    rows = spread_join(placed.select(key, "doc_id", "size", "document", "before"), targets, "key", "inner")
    rows = rows.withColumn("place", F.col("before") - F.col("first"))
    found = None
    for step, (above, below) in enumerate(zip(STEPS, (0, *STEPS))):
        own = rows.where(F.col("size") * above > F.col("target")) if above else rows
        own = own.where(F.col("size") * below <= F.col("target"))
        if found is not None:
            done = found.groupBy("key").agg(F.sum("size").alias("done"), F.sum(F.col("size") * F.col("copies")).alias("used"))
            own = spread_join(own, done, "key")
            left, open_ = F.col("target") - F.coalesce("used", F.lit(0)), F.col("source_size") - F.coalesce("done", F.lit(0))
            rate = F.when(open_ > 0, F.greatest(F.least(left / open_, F.lit(float(most))), F.lit(0.0))).otherwise(0.0)
            own = own.withColumn("rate", rate).drop("done", "used")
        own = stored(_with_copies(own, seed + step), "mix")
        found = own if found is None else found.unionByName(own)
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "document")


def take_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of the mix with all their columns, each as often as it is taken."""
    taken = mix_sources(docs, doc_id, text, source).groupBy("document").agg(F.count("*").alias("times"), F.sum("copies").alias("copies"))
    return take_documents(docs, taken.where("copies > 0"), doc_id, text, source)
