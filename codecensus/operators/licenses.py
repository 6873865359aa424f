"""License reports, alone and joined with languages and file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.functions.paths import file_name
from codecensus.functions.text import strip_whitespace
from codecensus.operators.languages import repo_languages
from codecensus.operators.ranking import top_counts


def top_licenses(licenses: DataFrame, k: int = 5) -> DataFrame:
    """Most common license texts, compared exactly; NULL is a group: ``(license, count)``."""
    return top_counts(licenses.select("license"), "license", k)


def _known(license_col: str = "license"):
    return F.coalesce(strip_whitespace(F.col(license_col)) != "", F.lit(False))


def license_by_language(langs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Repositories per (language, license) among repositories with a license row.

    The join key is the repository name, unique on both sides after the
    language pairs are made distinct, so the join does not fan out.
    """
    joined = repo_languages(langs).join(licenses.select("repo_name", "license"), "repo_name")
    return joined.groupBy("language", "license").agg(F.count(F.lit(1)).alias("repos"))


def unlicensed_repos_by_language(langs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Per language: repositories, those without a known license, and their share."""
    joined = repo_languages(langs).join(licenses.select("repo_name", "license"), "repo_name", "left")
    out = joined.groupBy("language").agg(
        F.count(F.lit(1)).alias("repos"),
        F.count_if(~_known()).alias("unlicensed_repos"),
    )
    return out.withColumn("share", (F.col("unlicensed_repos") / F.col("repos")).cast("double"))


def license_file_agreement(licenses: DataFrame, files: DataFrame) -> DataFrame:
    """Recorded license against presence of a LICENSE/LICENCE/COPYING file.

    Files are reduced to one flag per repository with a partial aggregate
    before the join, so the largest repository costs one row per task.
    """
    has_file = F.coalesce(F.lower(file_name("path")).rlike("^(license|licence|copying)"), F.lit(False))
    per_repo = files.groupBy("repo_name").agg(F.bool_or(has_file).alias("license_file"))
    joined = per_repo.join(licenses.select("repo_name", "license"), "repo_name")
    return joined.groupBy(_known().alias("license_known"), "license_file").agg(
        F.count(F.lit(1)).alias("repos")
    )


def top_licenses_normalized(licenses: DataFrame, k: int = 5) -> DataFrame:
    """Most common licenses once case and surrounding white space are ignored.

    ``MIT``, ``mit`` and ``'mit '`` form one group; NULL and blank values
    form the NULL group.  Returns ``(license, count)``.
    """
    norm = F.lower(strip_whitespace(F.col("license")))
    return top_counts(licenses.select(F.when(norm != "", norm).alias("license")), "license", k)
