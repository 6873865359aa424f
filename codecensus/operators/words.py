"""Words of the sampled source files: a search index, and what sets languages apart."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from codecensus.functions.imports import LANGUAGE_SUFFIXES
from codecensus.session import checkpoint_root

SEARCH_WORD = "[A-Za-z0-9]+"
#: Runs of letters, digits and underscores that do not begin with a digit.
NAME = r"(?<![A-Za-z0-9_])[A-Za-z_][A-Za-z0-9_]*"


def store_search_index(contents: DataFrame, path: str) -> None:
    """Store a word index of all file bodies under ``path``, for ``search_code``.

    ``words`` holds one row per word and file with the number of occurrences
    and the length of the file in words.  It is sorted by word, so a search
    reads little more than the rows of its own words.  ``files`` names the
    files, ``totals`` holds their number and the sum of their lengths.  Nothing
    may be stored at ``path`` before.
    """
    found = F.transform(F.regexp_extract_all("content", F.lit(SEARCH_WORD), F.lit(0)), F.lower)
    files = contents.where("content is not null").select("id", found.alias("words"))
    # The empty word stands for the file itself, so that files without words count.
    rows = files.select("id", F.size("words").alias("length"), F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
    counts = rows.groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("times"))
    counts.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{path}/words")
    stored = contents.sparkSession.read.schema(counts.schema).parquet(f"{path}/words").where("word = ''")
    stored.agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("words")).write.parquet(f"{path}/totals")
    contents.select("id", "sample_repo_name", "sample_path").write.parquet(f"{path}/files")


def search_code(spark: SparkSession, path: str, query: str, k: int = 20) -> DataFrame:
    """The ``k`` files of the index under ``path`` that fit the words of ``query`` best.

    Files are scored by BM25 with k1 = 1.2 and b = 0.75.  Returns ``(rank, id,
    sample_repo_name, sample_path, score)``; ties go to the smaller id.
    """
    words = sorted({w.lower() for w in re.findall(SEARCH_WORD, query)})
    hits = spark.read.parquet(f"{path}/words").where(F.col("word").isin(words))
    holding = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    totals = spark.read.parquet(f"{path}/totals").select("files", (F.col("words") / F.col("files")).alias("mean"))
    # One row per word of the query, and a single row of totals.
    hits = hits.join(F.broadcast(holding), "word").join(F.broadcast(totals))
    rarity = F.log(1 + (F.col("files") - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    part = rarity * 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.col("mean"))
    # Parts are added in the order of words, so that equal files get equal scores.
    parts = F.array_sort(F.collect_list(F.struct("word", part.alias("part"))))
    scored = hits.groupBy("id").agg(F.aggregate(parts, F.lit(0.0), lambda total, p: total + p["part"]).alias("score"))
    order = [F.desc("score"), "id"]
    best = scored.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    named = spark.read.parquet(f"{path}/files").join(F.broadcast(best), "id")
    return named.select("rank", "id", "sample_repo_name", "sample_path", "score")


def distinctive_words_by_language(contents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that are more common in the files of a language than in all others.

    Returns ``(language, rank, word, share, other_share)``: the shares of files
    that hold the word, inside and outside the language.  Words are ranked by
    the difference, compared in whole numbers, so equal ones are ties.
    """
    checkpoint_root(contents.sparkSession)
    lengths = sorted({len(s) for s in LANGUAGE_SUFFIXES.values()})
    known = F.array(*[F.lit(s) for s in sorted(set(LANGUAGE_SUFFIXES.values()))])
    endings = F.array_intersect(F.array(*[F.right("sample_path", F.lit(n)) for n in lengths]), known)
    names = F.array_distinct(F.regexp_extract_all("content", F.lit(NAME), F.lit(0)))
    # The empty word is in every file: its counts are those of the files.
    rows = contents.where("content is not null").select(endings.alias("endings"), F.explode(F.concat(F.array(F.lit("")), names)).alias("word"))
    counts = rows.groupBy("word", "endings").agg(F.count(F.lit(1)).alias("n"))
    # The NULL suffix stands for all files.
    groups = F.concat(F.array(F.lit(None).cast("string")), "endings")
    counts = counts.select("word", F.explode(groups).alias("suffix"), "n").groupBy("word", "suffix").agg(F.sum("n").alias("n"))
    everywhere = F.max(F.when(F.col("suffix").isNull(), F.col("n"))).over(Window.partitionBy("word"))
    counts = counts.withColumn("other", everywhere - F.col("n")).where("suffix is not null").checkpoint()

    # One row per suffix of a known language.
    sizes = counts.where("word = ''").select("suffix", F.col("n").alias("files"), F.col("other").alias("other_files"))
    compared = counts.where("word != ''").join(F.broadcast(sizes), "suffix")
    exact = [F.col(c).cast("decimal(19,0)") for c in ("n", "other_files", "other", "files")]
    compared = compared.withColumn("lead", exact[0] * F.greatest(exact[1], F.lit(1)) - exact[2] * exact[3]).where("lead > 0")
    order = Window.partitionBy("suffix").orderBy(F.desc("lead"), "word")
    best = compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    languages = contents.sparkSession.createDataFrame(list(LANGUAGE_SUFFIXES.items()), "language string, suffix string")
    share, other_share = F.col("n") / F.col("files"), F.col("other") / F.greatest("other_files", F.lit(1))
    return best.join(F.broadcast(languages), "suffix").select("language", "rank", "word", share.alias("share"), other_share.alias("other_share"))
