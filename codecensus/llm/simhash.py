"""Near-duplicate texts by SimHash, with candidates cut down by pigeonring chains."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codecensus.llm.tables import content_key, spread_join, stored, take_documents, text_columns
from codecensus.operators.components import connected_components

#: Fingerprints of a bucket that are compared with each other; larger buckets
#: are linked through shared neighbour values instead.
CROWD = 256


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words lie between white space.  A text of fewer
    words is one shingle; one without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*[words[i:] for i in range(size)])), dtype="<u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def ring(bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each start on the ring of segments: the key mask and the chain's budgets.

    The 64 bits are cut into 2 * ``bits`` + 1 segments laid in a ring.  If two
    fingerprints differ in at most ``bits`` bits, some start has the property
    that every chain of l segments from it differs in at most its share,
    l * bits / segments.  The first two shares are below one, so those
    segments are equal and serve as the key.  Each budget is a mask of the
    chain's bits and the most differences allowed.
    """
    count = 2 * bits + 1
    cuts = [64 * i // count for i in range(count + 1)]
    masks = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(count)]
    found = []
    for start in range(count):
        chains = [sum(masks[(start + k) % count] for k in range(length)) for length in range(1, count + 1)]
        found.append((chains[min(1, count - 1)], [(mask, (k + 1) * bits // count) for k, mask in enumerate(chains)][2:]))
    return found


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _links(prints: DataFrame, bits: int) -> DataFrame:
    """Pairs of fingerprints that connect all those within ``bits`` of each other."""
    starts = ring(bits)
    keys = [F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(_signed(key)).alias("key")) for i, (key, _) in enumerate(starts)]
    keyed = stored(prints.select("fingerprint", F.explode(F.array(*keys)).alias("at")).select("fingerprint", "at.*"), "segments")
    crowds = stored(keyed.groupBy("start", "key").count().where(F.col("count") > CROWD).select("start", "key"), "crowds")

    few = keyed.join(crowds, ["start", "key"], "left_anti")
    differ = F.col("fingerprint").bitwiseXOR(F.col("other"))
    chain = F.lit(False)
    for i, (_, budgets) in enumerate(starts):
        fits = F.col("start") == i
        for mask, most in budgets:
            fits = fits & (F.bit_count(differ.bitwiseAND(_signed(mask))) <= most)
        chain = chain | fits
    pairs = few.join(few.withColumnRenamed("fingerprint", "other"), ["start", "key"]).where("fingerprint < other")
    near = pairs.where(chain).where(F.bit_count(differ) <= bits).select("fingerprint", "other")

    # Two fingerprints differ in at most 2r bits exactly if changing up to r
    # bits in each can make them equal.  The changed values are new keys, each
    # shared by few fingerprints however many the bucket holds.
    crowded = keyed.join(crowds, ["start", "key"], "left_semi")
    changes = []
    for key, _ in starts:
        free = [b for b in range(64) if not key >> b & 1]
        masks = [sum(1 << b for b in chosen) for r in range(bits // 2 + 1) for chosen in combinations(free, r)]
        changes.append(F.array(*[_signed(m) for m in masks]))
    values = crowded.withColumn("change", F.explode(F.element_at(F.array(*changes), F.col("start") + 1)))
    values = values.select("fingerprint", "start", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("value"))
    least = F.expr("min(fingerprint) over (partition by start, value)")
    shared = values.select("fingerprint", least.alias("other")).where("fingerprint != other")
    return near.unionByName(shared).distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 3, bits: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``bits`` bits (an even number).

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` as 16 hex
    digits, ``component_id``, the smallest id reachable over such links,
    ``document``, a hash of id and text, and ``keep_document``, that of the row
    that stays: the one with the smallest id, then the smallest hash.
    Missing and empty texts share fingerprint zero.  A row without an id
    belongs to its group but never names it.

    Equal fingerprints are one node, so copies are never paired.
    """
    if bits % 2:
        raise ValueError("bits must be even")

    def make(texts: list) -> dict[str, object]:
        return {"fingerprint": np.array([fingerprint(t, shingle) for t in texts], dtype=np.int64)}

    texts = docs.select(F.col(doc_id).alias("doc_id"), content_key(doc_id, text).alias("document"), F.col(text).alias("text"))
    rows = stored(text_columns(texts, ["doc_id", "document"], "text", make, "fingerprint long"), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "document")).alias("first")), "distinct_fingerprints")
    groups = connected_components(_links(prints.select("fingerprint"), bits))
    named = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    named = stored(named, "groups")
    least = named.groupBy("component").agg(F.min("first").alias("least"))
    named = spread_join(named, least, "component").select(
        "fingerprint", F.col("least.doc_id").alias("component_id"), F.col("least.document").alias("keep_document")
    )
    return spread_join(rows, named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "document", "keep_document"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, bits: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that stay, one for each group, with all their columns."""
    kept = near_duplicates(docs, shingle, bits, doc_id, text).where("document = keep_document").groupBy("document")
    return take_documents(docs, kept.agg(F.count("*").alias("times"), F.lit(1).alias("copies")), doc_id, text)
