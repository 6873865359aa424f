"""Reports over sampled file bodies."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codecensus.functions.paths import extension


def content_size_by_extension(contents: DataFrame) -> DataFrame:
    """Per extension of the sample path: bodies, binary bodies and their sizes."""
    rows = contents.select(extension("sample_path").alias("extension"), "binary", "size")
    return rows.groupBy("extension").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("binary")).alias("binary_files"),
        F.sum("size").cast("bigint").alias("total_size"),
        F.avg("size").cast("double").alias("avg_size"),
        F.max("size").cast("bigint").alias("max_size"),
    )


def indentation_by_extension(contents: DataFrame) -> DataFrame:
    """Per extension: text bodies, and those with more lines that begin with a tab or with a space.

    Lines are counted inside each text, so no text becomes several rows.
    """
    text = F.concat(F.lit("\n"), "content")
    tabs, spaces = (F.regexp_count(text, F.lit("\n" + c)) for c in ("\t", " "))
    rows = contents.where(F.col("content").isNotNull()).select(
        extension("sample_path").alias("extension"), (tabs - spaces).alias("more_tabs")
    )
    return rows.groupBy("extension").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("more_tabs") > 0).alias("tab_files"),
        F.count_if(F.col("more_tabs") < 0).alias("space_files"),
    )


def approx_content_size_quantiles(
    contents: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Per extension of text bodies: count and approximate size quantiles.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so no
    group is sorted; with ``accuracy`` 10000 the rank error is at most n/10000.
    """
    rows = contents.where(F.col("binary") == F.lit(False)).select(
        extension("sample_path").alias("extension"), "size"
    )
    out = rows.groupBy("extension").agg(
        F.count(F.lit(1)).alias("files"),
        F.percentile_approx("size", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return out.select("extension", "files", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def sampled_files_missing_from_files(contents: DataFrame, files: DataFrame) -> DataFrame:
    """Sampled bodies whose (repository, ref, path, id) matches no file row.

    An anti join on 128 bits of hash of all four keys: of each file row only
    these are shuffled, and a hot repository spreads over many tasks.
    """
    def key(*columns: str) -> list[Column]:
        known = reduce(and_, [F.col(c).isNotNull() for c in columns])
        return [F.when(known, F.xxhash64(F.lit(i), *columns)).alias(f"key{i}") for i in (1, 2)]

    sampled = contents.select("id", "sample_repo_name", "sample_path", *key("sample_repo_name", "sample_ref", "sample_path", "id"))
    return sampled.join(files.select(*key("repo_name", "ref", "path", "id")), ["key1", "key2"], "left_anti").drop("key1", "key2")
