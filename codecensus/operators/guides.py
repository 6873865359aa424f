"""Reports that bring several exports together: repositories and languages at a glance.

Each export is first reduced to one row per repository.  These small tables
are stacked and grouped once, which takes the place of a chain of outer joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.functions.imports import LANGUAGE_SUFFIXES, first_import, import_filter
from codecensus.functions.languages import distinct_names
from codecensus.functions.repos import repo_list
from codecensus.operators import activity, files as file_reports
from codecensus.operators.languages import one_row_per_repo, primary_languages, repo_languages
from codecensus.operators.license_texts import license_name


def _by_repo(*tables: DataFrame) -> DataFrame:
    """One row per ``repo_name`` found in any table, with all their columns.

    No column is in two tables, and no table has two different rows of one repository.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).where("repo_name is not null")
    return stacked.groupBy("repo_name").agg(*[F.max(c).alias(c) for c in stacked.columns if c != "repo_name"])


def repository_catalog(langs: DataFrame, licenses: DataFrame, files: DataFrame, contents: DataFrame, commits: DataFrame) -> DataFrame:
    """All repositories that any export names, with language, license, files and history.

    Columns of an export that does not name the repository are NULL.
    """
    return _by_repo(
        langs.select("repo_name"),
        primary_languages(langs),
        licenses.select("repo_name", "license"),
        file_reports.repo_file_summary(files).select("repo_name", "files", "has_readme", "build_tools"),
        contents.groupBy(F.col("sample_repo_name").alias("repo_name")).agg(F.count(F.lit(1)).alias("sampled_files")),
        activity.repo_activity_summary(commits).select("repo_name", "commits", "authors", "last_commit"),
    )


def _suffixes(spark) -> DataFrame:
    return spark.createDataFrame(list(LANGUAGE_SUFFIXES.items()), "language string, suffix string")


def source_files_by_language(files: DataFrame, langs: DataFrame) -> DataFrame:
    """Per known language: its source files, their repositories, and those that declare it.

    A path is looked up by its last characters, once per length that suffixes
    have, instead of being compared with every suffix.
    """
    known = _suffixes(files.sparkSession)
    lengths = sorted({len(s) for s in LANGUAGE_SUFFIXES.values()})
    endings = F.array_distinct(F.array(*[F.right("path", F.lit(n)) for n in lengths]))
    ended = files.where(F.col("path").isNotNull()).select("repo_name", F.explode(endings).alias("suffix"))
    # The suffixes are constants, few enough for every task.
    matched = ended.join(F.broadcast(known.select("suffix").distinct()), "suffix").groupBy("suffix", "repo_name").agg(F.count(F.lit(1)).alias("files"))
    found = matched.join(F.broadcast(known), "suffix").select("language", "repo_name", "files", F.lit(False).alias("declared"))
    declared = repo_languages(langs).select("language", "repo_name", F.lit(0).cast("bigint").alias("files"), F.lit(True).alias("declared"))
    both = found.union(declared).groupBy("language", "repo_name").agg(F.sum("files").alias("files"), F.bool_or("declared").alias("declared"))
    counts = both.groupBy("language").agg(
        F.sum("files").alias("files"),
        F.count_if(F.col("files") > 0).alias("file_repos"),
        F.count_if("declared").alias("declared_repos"),
        F.count_if(F.col("declared") & (F.col("files") > 0)).alias("both_repos"),
    )
    return known.join(counts, "language", "left").na.fill(0)


def language_guide(
    langs: DataFrame, licenses: DataFrame, files: DataFrame, contents: DataFrame, commits: DataFrame, as_of: int = activity.DEFAULT_AS_OF
) -> DataFrame:
    """Per language: its repositories, their habits, and the most frequent companions.

    Everything known of a repository becomes a note (kind and value) on each
    of its languages.  Notes are counted, and the most frequent value of each
    kind is chosen, the smallest of equally frequent ones.
    """
    tools = list(dict.fromkeys(file_reports.BUILD_MARKERS))
    profile = file_reports.repo_file_flags(files).select("repo_name", (F.col("readme_rows") > 0).alias("readme"), file_reports.flagged_tools(tools).alias("tools"))
    recent = commits.where(activity.is_recent(as_of)).select(F.explode(repo_list("repo_name")).alias("repo_name")).distinct()
    repos = _by_repo(
        one_row_per_repo(langs).select("repo_name", distinct_names("language_name").alias("languages")),
        profile,
        recent.withColumn("recent", F.lit(True)),
        licenses.select("repo_name", license_name().alias("license")),
    )

    def notes(kind: str, values: str) -> str:
        return f"transform({values}, v -> struct('{kind}' as kind, v as value))"

    flags = "filter(array('repo', if(readme, 'readme', null), if(recent, 'recent', null)), v -> v is not null)"
    known = [notes("", flags), notes("partner", "filter(languages, v -> v != language)"), notes("tool", "coalesce(tools, array())"), notes("license", "filter(array(license), v -> v is not null)")]
    of_repos = repos.withColumn("language", F.explode("languages")).select("language", F.explode(F.expr(f"concat({', '.join(known)})")).alias("note"))

    imports = contents.where(import_filter("content")).select(F.col("sample_repo_name").alias("repo_name"), "sample_path", first_import().alias("value"))
    imports = imports.join(repo_languages(langs), "repo_name").join(F.broadcast(_suffixes(langs.sparkSession)), "language", "left")
    imports = imports.where(F.col("sample_path").endswith(F.coalesce("suffix", F.lit(""))))
    of_files = imports.select("language", F.struct(F.lit("dependency").alias("kind"), "value").alias("note"))

    counted = of_repos.union(of_files).groupBy("language", "note").agg(F.count(F.lit(1)).alias("n")).select("language", "note.*", "n")
    flag = [F.coalesce(F.max(F.when((F.col("kind") == "") & (F.col("value") == v), F.col("n"))), F.lit(0)) for v in ("repo", "readme", "recent")]
    best = [F.min(F.when(F.col("kind") == k, F.struct(-F.col("n"), "value")))["value"].alias(f"top_{name}") for k, name in
            (("partner", "partner"), ("license", "license"), ("tool", "build_tool"), ("dependency", "dependency"))]
    return counted.groupBy("language").agg(flag[0].alias("repos"), flag[1].alias("readme_repos"), flag[2].alias("recent_repos"), *best)
