"""Language reports over the cleaned language table.

Input is ``(repo_name, language_name, language_bytes)`` as produced by
``cleaning.clean_languages``.  Row-level reports count every input row,
repeated rows again; repository-level reports count each distinct
``repo_name`` once (repeated rows of one repository are copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.functions.languages import distinct_names
from codecensus.operators.ranking import ranked, top_counts


def top_languages(langs: DataFrame, k: int = 15) -> DataFrame:
    """Languages by number of list entries: ``(language, count)``, top ``k``.

    Every entry counts, repeats included; bytes are ignored.  The explode
    feeds a partial aggregate, so only one row per language and task is
    shuffled.
    """
    entries = langs.select(F.explode("language_name").alias("language"))
    return top_counts(entries, "language", k)


def top_single_languages(langs: DataFrame, k: int = 5) -> DataFrame:
    """Languages of rows that list exactly one: ``(language_name, count)``, top ``k``."""
    single = langs.where(F.array_size("language_name") == 1).select(
        F.get(F.col("language_name"), 0).alias("language_name")
    )
    return top_counts(single, "language_name", k)


def multi_language_stats(langs: DataFrame) -> DataFrame:
    """Rows with more than one language and the mean list length over non-NULL lists.

    One aggregate, one job: ``(total_multi_language_repos, avg_languages_per_repo)``.
    """
    n = F.array_size("language_name")
    return langs.agg(
        F.count_if(n > 1).alias("total_multi_language_repos"),
        F.avg(n).cast("double").alias("avg_languages_per_repo"),
    )


def language_combinations(langs: DataFrame, language: str = "C", k: int = 25) -> DataFrame:
    """Most frequent whole lists (order and repeats kept) of multi-language rows using ``language``."""
    rows = langs.where((F.array_size("language_name") > 1) & F.array_contains("language_name", language))
    counted = rows.groupBy("language_name").agg(F.count(F.lit(1)).alias("count"))
    return ranked(counted, "count", "language_name", k)


def repos_using_language(langs: DataFrame, language: str = "Python") -> DataFrame:
    """Rows whose list contains ``language`` exactly: ``(sample_repo_name)``, one per row."""
    return langs.where(F.array_contains("language_name", language)).select(
        F.col("repo_name").alias("sample_repo_name")
    )


def one_row_per_repo(langs: DataFrame) -> DataFrame:
    """Keep one row of each repository; its repeated rows are copies."""
    return langs.dropDuplicates(["repo_name"])


def repo_languages(langs: DataFrame) -> DataFrame:
    """Distinct ``(repo_name, language)`` pairs: each repository's distinct names."""
    return (
        langs.select("repo_name", F.explode(distinct_names("language_name")).alias("language"))
        .distinct()
    )


def language_bytes_ranking(langs: DataFrame) -> DataFrame:
    """Every language with its total bytes over repositories and its repository count."""
    entries = one_row_per_repo(langs).select(
        "repo_name",
        F.explode(F.arrays_zip("language_name", "language_bytes")).alias("e"),
    )
    per_repo = entries.groupBy("repo_name", F.col("e.language_name").alias("language")).agg(
        F.sum(F.coalesce(F.col("e.language_bytes"), F.lit(0))).alias("bytes")
    )
    totals = per_repo.where(F.col("language").isNotNull()).groupBy("language").agg(
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.count(F.lit(1)).alias("repos"),
    )
    return ranked(totals, "total_bytes", "language")


def language_pair_counts(langs: DataFrame) -> DataFrame:
    """Repositories per unordered pair of different languages: ``(language_a, language_b, repos)``.

    Pairs come from each repository's sorted distinct names, so a pair is
    emitted once per repository and ``language_a < language_b``.
    """
    sets = (
        one_row_per_repo(langs)
        .select(distinct_names("language_name").alias("s"))
        .where(F.size("s") >= 2)
    )
    firsts = sets.select("s", F.posexplode("s").alias("i", "language_a"))
    pairs = firsts.select(
        "language_a",
        F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("language_b"),
    )
    return pairs.groupBy("language_a", "language_b").agg(F.count(F.lit(1)).alias("repos"))


def top_language_sets(langs: DataFrame, k: int = 25) -> DataFrame:
    """Most common sets (sorted distinct names) of two or more languages: ``(languages, repos)``."""
    sets = one_row_per_repo(langs).select(distinct_names("language_name").alias("languages"))
    counted = (
        sets.where(F.size("languages") >= 2)
        .groupBy("languages")
        .agg(F.count(F.lit(1)).alias("repos"))
    )
    return ranked(counted, "repos", "languages", k)


def primary_languages(langs: DataFrame) -> DataFrame:
    """Each repository's primary language: most bytes, ties to the smallest name.

    Entries with NULL bytes are ignored; repositories with no sized entry are
    left out.  Returns ``(repo_name, language)``.
    """
    entries = one_row_per_repo(langs).select(
        "repo_name", F.explode(F.arrays_zip("language_name", "language_bytes")).alias("e")
    )
    sized = entries.where(F.col("e.language_bytes").isNotNull() & F.col("e.language_name").isNotNull())
    totals = sized.groupBy("repo_name", F.col("e.language_name").alias("language")).agg(
        F.sum("e.language_bytes").alias("bytes")
    )
    best = totals.groupBy("repo_name").agg(
        F.min(F.struct((-F.col("bytes")).alias("neg_bytes"), F.col("language"))).alias("best")
    )
    return best.select("repo_name", F.col("best.language").alias("language"))


def primary_language_counts(langs: DataFrame) -> DataFrame:
    """Repositories per primary language: ``(language, repos)``."""
    counted = primary_languages(langs).groupBy("language").agg(F.count(F.lit(1)).alias("repos"))
    return ranked(counted, "repos", "language")
