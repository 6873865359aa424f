"""Exact de-duplication of texts, with frequent texts kept out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.llm.tables import content_key, stored, take_documents

#: A text on at least this share of rows is surely found to be frequent.
FREQUENT = 0.005


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    White space is space, tab, line feed, vertical tab, form feed and carriage
    return; a missing text counts as empty.  Of equal texts the longest
    original (in code points), then the smallest id stays.  Returns one row
    per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``,
    ``document``, a hash of id and text, and ``keep_document``, that of the row
    that stays.  Rows that repeat an id and text are all reported, each as what
    it is; a missing id never wins over a present one.

    Misra-Gries counters find the digests that may be frequent, at most
    1 / ``FREQUENT`` of them.  Their winners are computed with partial
    aggregates and broadcast, so their rows are decided where they lie.  Only
    the other digests, each on few rows, are shuffled.
    """
    squeezed = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")
    rows = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.sha2(squeezed.cast("binary"), 256).alias("text_sha256"),
            F.coalesce(F.char_length(text), F.lit(0)).alias("length"),
            content_key(doc_id, text).alias("document"),
        ),
        "digests",
    )
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.isnull("doc_id").alias("unnamed"), "doc_id", "document"))
    groups = (best["doc_id"].alias("keep_id"), best["document"].alias("keep_document"), F.count("*").alias("group_size"))

    frequent = rows.stat.freqItems(["text_sha256"], FREQUENT).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = rows.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256").agg(*groups)
    winners = stored(winners, "frequent_texts")
    hot = rows.join(F.broadcast(winners), "text_sha256")
    rest = rows.join(F.broadcast(winners), "text_sha256", "left_anti")
    rest = rest.join(rest.groupBy("text_sha256").agg(*groups), "text_sha256")
    return hot.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256", "document", "keep_document"
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns."""
    kept = exact_copies(docs, doc_id, text).where("document = keep_document").groupBy("document")
    return take_documents(docs, kept.agg(F.count("*").alias("times"), F.lit(1).alias("copies")), doc_id, text)
