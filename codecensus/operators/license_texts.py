"""Licenses of sampled license files, told by their words.

A body is compared with the reference texts of licenses where it lies: there is
one text for each license, so all of them are sent to every task.  Only texts
that can reach the asked similarity are compared: their numbers of words must be
close, and the body must hold one of the text's rarest words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codecensus.functions.text import strip_whitespace
from codecensus.session import checkpoint_root

#: Twice the shared words of two texts are at least this many hundredths of their words.
SIMILAR = 90


def word_set(text: str) -> Column:
    """The distinct runs of ASCII letters and digits in a text, in lower case and sorted; none for NULL."""
    words = F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), F.lit(0))
    # Joins would filter out NULL first, and for that find the words of each text twice.
    return F.coalesce(F.array_sort(F.array_distinct(F.transform(words, F.lower))), F.array().cast("array<string>"))


def _digest() -> Column:
    """A digest of a set of words, much shorter to shuffle than the set."""
    return F.unhex(F.sha2(F.array_join("words", " "), 256))


def license_name(license_col: str = "license") -> Column:
    """A license trimmed and lower-cased; NULL if nothing is left."""
    return F.nullif(F.lower(strip_whitespace(F.col(license_col))), F.lit(""))


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """So many of the rarest words of each set that every similar set holds one of them: ``(id, rarest)``."""
    words = sets.select("id", F.size("words").alias("size"), F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    ordered = words.join(counts, "word").groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("sets", "word"))).alias("words"))
    # At least this many words are shared, so not all of them can be missing from the first ones.
    shared = F.ceil(F.col("size") * percent / (200 - percent))
    return ordered.select("id", F.slice("words.word", F.lit(1), (F.col("size") - shared + 1).cast("int")).alias("rarest"))


def similar_texts(bodies: DataFrame, texts: DataFrame, percent: int = SIMILAR) -> DataFrame:
    """The license of each distinct row of ``bodies``: its columns, ``license`` and ``digest``.

    It is that of the row of ``texts`` (``license``, ``words``) whose words are
    most similar to the body's ``words``, the smallest of equally similar ones;
    bodies without a similar text are left out.  ``texts`` holds a few texts for
    each license and is broadcast.
    """
    checkpoint_root(bodies.sparkSession)
    texts = texts.select("license", "words").where(F.size("words") > 0).withColumn("digest", _digest()).dropDuplicates(["license", "digest"])
    texts = texts.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    texts = texts.join(_rarest(texts, percent), "id").select("license", F.col("words").alias("text_words"), "rarest")
    shared, sizes = F.size(F.array_intersect("words", "text_words")), F.size("words") + F.size("text_words")
    close = F.least(F.size("words"), F.size("text_words")) * (200 - percent) >= F.greatest(F.size("words"), F.size("text_words")) * percent
    # The cheapest condition comes first, as most pairs fail it.
    similar = bodies.join(F.broadcast(texts), close & F.arrays_overlap("words", "rarest") & (shared * 200 >= sizes * percent))
    similar = similar.select(*bodies.columns, _digest().alias("digest"), F.struct((-shared / sizes).alias("unlike"), "license").alias("match"))
    keys = [c for c in bodies.columns if c != "words"]
    best = similar.groupBy(*keys, "digest").agg(F.first("words").alias("words"), F.min("match").alias("best"))
    return best.select(*bodies.columns, "best.license", "digest")


def license_change_candidates(licenses: DataFrame, license_files: DataFrame, license_texts: DataFrame) -> DataFrame:
    """Repositories whose recorded license is none of those that their license files hold.

    Returns ``(repo_name, recorded_license, text_licenses)``.  Repositories
    without a recorded license, or without a file of a known one, are left out.
    """
    texts = license_texts.select(license_name().alias("license"), word_set("text").alias("words")).where("license is not null")
    files = license_files.select(F.col("sample_repo_name").alias("repo_name"), word_set("content").alias("words"))
    found = similar_texts(files, texts).groupBy("repo_name").agg(F.array_sort(F.collect_set("license")).alias("text_licenses"))
    recorded = licenses.select("repo_name", license_name().alias("recorded_license")).where("recorded_license is not null")
    joined = recorded.join(found, "repo_name").where(~F.array_contains("text_licenses", F.col("recorded_license")))
    return joined.select("repo_name", "recorded_license", "text_licenses")
