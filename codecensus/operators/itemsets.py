"""Frequent language sets and association rules between languages.

Transactions are the distinct repositories with a non-empty language list,
each the set of its distinct names.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.functions.languages import distinct_names
from codecensus.operators.languages import one_row_per_repo


def transactions(langs: DataFrame) -> DataFrame:
    """``(repo_name, items)``: one row per repository with at least one language."""
    return (
        one_row_per_repo(langs)
        .select("repo_name", distinct_names("language_name").alias("items"))
        .where(F.size("items") > 0)
    )


def frequent_language_sets(langs: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every language set held by at least ``min_support`` of the transactions.

    Uses Spark's parallel FP-growth, which counts single items, then builds
    conditional trees per item in parallel; only the frequent-item list (at
    most the number of distinct languages) reaches the driver.
    Returns ``(items, support, size)`` with items sorted by code point.
    """
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(transactions(langs))
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("bigint").alias("support"),
        F.size("items").cast("int").alias("size"),
    )


def pairs_of(sets: DataFrame, col: str = "items") -> DataFrame:
    """``(language_a, language_b)`` for each pair in each sorted set, ``a < b``."""
    firsts = sets.select(col, F.posexplode(col).alias("_i", "language_a"))
    return firsts.select("language_a", F.explode(F.slice(col, F.col("_i") + 2, F.size(col))).alias("language_b"))


def language_association_rules(
    langs: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3
) -> DataFrame:
    """Rules A -> B between single languages with support, confidence and lift.

    Built from exact counts over one transactions frame (items, pairs and
    N all derive from it, so its de-duplication runs once): ``support`` is
    the number of repositories with both, ``confidence = support /
    support(A)`` and ``lift = confidence / (support(B) / N)``, N entering as
    a scalar subquery.
    """
    tx = transactions(langs)
    n = tx.agg(F.count(F.lit(1))).scalar()
    items = tx.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("item_support"))
    pairs = pairs_of(tx).groupBy("language_a", "language_b").agg(F.count(F.lit(1)).alias("support"))
    both_ways = pairs.select(
        F.col("language_a").alias("antecedent"), F.col("language_b").alias("consequent"), "support"
    ).unionByName(
        pairs.select(F.col("language_b").alias("antecedent"), F.col("language_a").alias("consequent"), "support")
    )
    a = items.select(F.col("item").alias("antecedent"), F.col("item_support").alias("support_a"))
    b = items.select(F.col("item").alias("consequent"), F.col("item_support").alias("support_b"))
    rules = both_ways.join(a, "antecedent").join(b, "consequent")
    rules = rules.withColumn("confidence", (F.col("support") / F.col("support_a")).cast("double"))
    rules = rules.withColumn("lift", (F.col("confidence") / (F.col("support_b") / n)).cast("double"))
    return rules.where(
        (F.col("support") >= F.lit(min_support) * n) & (F.col("confidence") >= F.lit(min_confidence))
    ).select("antecedent", "consequent", "support", "confidence", "lift")
