"""Imported dependencies in the sampled source files of a language's repositories.

Bodies are filtered (suffix, import pattern) and reduced to the imported
names before any shuffle, so file text never crosses the network; the
repository list joins as a semi join, so a repository listed twice cannot
duplicate files.  Adaptive execution broadcasts the list when it turns out
small and splits skewed repositories otherwise.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from codecensus.functions.imports import (
    COMMON_LANGUAGES,
    LANGUAGE_SUFFIXES,
    all_imports,
    first_import,
    import_filter,
    suffix_for,
)
from codecensus.functions.languages import distinct_names
from codecensus.operators.languages import repos_using_language
from codecensus.operators.ranking import ranked


def _language_files(
    contents: DataFrame, langs: DataFrame, language: str, suffix: str | None, *extra
) -> DataFrame:
    sfx = suffix_for(language, suffix)
    candidates = contents.where(
        F.col("sample_path").endswith(sfx) & import_filter("content")
    ).select("id", "sample_repo_name", "sample_path", *extra)
    return candidates.join(repos_using_language(langs, language), "sample_repo_name", "left_semi")


def import_files(contents: DataFrame, langs: DataFrame, language: str = "Python", suffix: str | None = None) -> DataFrame:
    """Bodies in ``language`` repositories, with its suffix and an import statement."""
    return _language_files(contents, langs, language, suffix).select("id", "sample_repo_name", "sample_path")


def top_dependencies(
    contents: DataFrame,
    langs: DataFrame,
    language: str = "Python",
    k: int = 5,
    matches: str = "first",
    suffix: str | None = None,
) -> DataFrame:
    """Most imported names: the first import of each file, or every import (``matches='all'``)."""
    if matches == "first":
        deps = _language_files(contents, langs, language, suffix, first_import().alias("dependency"))
    elif matches == "all":
        deps = _language_files(contents, langs, language, suffix, all_imports().alias("deps")).select(
            F.explode("deps").alias("dependency")
        )
    else:
        raise ValueError("matches must be 'first' or 'all'")
    counted = deps.groupBy("dependency").agg(F.count(F.lit(1)).alias("count"))
    return ranked(counted, "count", "dependency", k)


def dependency_repo_counts(
    contents: DataFrame, langs: DataFrame, language: str = "Python", suffix: str | None = None
) -> DataFrame:
    """Every imported name with the repositories and files importing it."""
    files = _language_files(
        contents, langs, language, suffix, F.array_distinct(all_imports()).alias("deps")
    )
    per_repo = files.select("sample_repo_name", F.explode("deps").alias("dependency")).groupBy(
        "dependency", "sample_repo_name"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_repo.groupBy("dependency").agg(
        F.count(F.lit(1)).alias("repos"), F.sum("n").cast("bigint").alias("files")
    )


def top_dependencies_by_language(
    contents: DataFrame, langs: DataFrame, languages: tuple[str, ...] = COMMON_LANGUAGES, k: int = 5
) -> DataFrame:
    """First-import rankings for several languages in one job: ``(language, rank, dependency, count)``.

    Bodies with an import are scanned once; each joins the distinct
    (repository, language) pairs of the chosen languages and keeps those whose
    path ends with that language's suffix.
    """
    spark = contents.sparkSession
    chosen = spark.createDataFrame(
        [(lang, LANGUAGE_SUFFIXES.get(lang, "")) for lang in dict.fromkeys(languages)],
        "language string, suffix string",
    )
    pairs = (
        langs.select(F.col("repo_name").alias("sample_repo_name"), F.explode(distinct_names("language_name")).alias("language"))
        .join(F.broadcast(chosen), "language")
        .distinct()
    )
    suffixes = [F.col("sample_path").endswith(s) for s in {LANGUAGE_SUFFIXES.get(lang, "") for lang in languages}]
    sources = contents.where(reduce(or_, suffixes, F.lit(False)))
    bodies = sources.where(import_filter("content")).select(
        "sample_repo_name", "sample_path", first_import().alias("dependency")
    )
    matched = bodies.join(pairs, "sample_repo_name").where(F.col("sample_path").endswith(F.col("suffix")))
    counted = matched.groupBy("language", "dependency").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("language").orderBy(F.col("count").desc(), F.col("dependency").asc())
    return (
        counted.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("language", "rank", "dependency", "count")
    )
