"""Commit activity reports over the cleaned commit table.

A commit row lists the repositories holding it as bracketed text; a row
counts for every repository it lists where a report is per repository.  The
same commit id can appear on several rows, so commit counts are distinct
counts of ids.  Authors are e-mail addresses trimmed and lower-cased.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from codecensus.functions.dates import utc_month_text, utc_year, weekday_hour
from codecensus.functions.repos import parent_list, repo_list
from codecensus.functions.text import normalized_email
from codecensus.operators.files import build_tool_repos
from codecensus.operators.languages import repo_languages
from codecensus.operators.ranking import ranked

# 2022-12-01T00:00:00Z, shortly after the export ends.
DEFAULT_AS_OF = 1669852800
DEFAULT_DAYS = 730
# 2005-01-01T00:00:00Z: earlier author dates predate git and are not trusted.
EARLIEST_TRUSTED = 1104537600


def cutoff(as_of: int = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> int:
    return int(as_of) - int(days) * 86400


def is_recent(as_of: int = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> Column:
    """Author date strictly after ``as_of - days``; NULL dates are not recent."""
    return F.coalesce(F.col("date_seconds") > F.lit(cutoff(as_of, days)), F.lit(False))


def author() -> Column:
    return normalized_email("author_email")


def recent_commits(commits: DataFrame, as_of: int = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Rows authored after ``as_of - days`` (no upper bound): ``(commit, repo_name, date_seconds)``."""
    return commits.where(is_recent(as_of, days)).select("commit", "repo_name", "date_seconds")


def most_active_repos(
    commits: DataFrame,
    as_of: int = DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
    k: int = 25,
    count: str = "recent",
    split_repos: bool = False,
) -> DataFrame:
    """Top ``k`` repository groups by commits: ``(repo_name, count)``, ranked before limiting.

    ``count='recent'`` counts recent rows per stored repo_name text;
    ``count='lifetime'`` counts all dated rows of groups with a recent row;
    ``split_repos=True`` credits every repository a recent row lists.
    """
    recent = is_recent(as_of, days)
    if split_repos:
        if count != "recent":
            raise ValueError("split_repos counts recent rows only")
        rows = commits.select(F.explode(repo_list("repo_name")).alias("repo_name"), recent.alias("recent"))
        counted = rows.groupBy("repo_name").agg(F.count_if("recent").alias("count"))
    elif count == "recent":
        counted = commits.groupBy("repo_name").agg(F.count_if(recent).alias("count"))
    elif count == "lifetime":
        counted = (
            commits.groupBy("repo_name")
            .agg(F.count("date_seconds").alias("count"), F.max("date_seconds").alias("last"))
            .where(F.col("last") > F.lit(cutoff(as_of, days)))
            .select("repo_name", "count")
        )
    else:
        raise ValueError("count must be 'recent' or 'lifetime'")
    # Groups without a recent row are dropped after the aggregate: a filter on
    # the aggregate's output stays above it, so the author date is decoded once.
    counted = counted.where(F.col("count") > 0)
    return ranked(counted, "count", "repo_name", k)


def commits_per_year(commits: DataFrame) -> DataFrame:
    """Distinct commits per UTC year of the author date: ``(year, commits)``."""
    dated = commits.where(F.col("date_seconds").isNotNull())
    return dated.groupBy(utc_year("date_seconds").alias("year")).agg(
        F.count_distinct("commit").alias("commits")
    )


def monthly_active_repos(commits: DataFrame) -> DataFrame:
    """Per UTC month ``YYYY-MM``: distinct repositories listed and distinct commits."""
    dated = commits.where(F.col("date_seconds").isNotNull()).select(
        utc_month_text("date_seconds").alias("month"),
        "commit",
        F.explode_outer(repo_list("repo_name")).alias("repo"),
    )
    return dated.groupBy("month").agg(
        F.count_distinct("repo").alias("repos"), F.count_distinct("commit").alias("commits")
    )


def top_authors(commits: DataFrame, k: int = 25) -> DataFrame:
    """Top ``k`` authors by distinct commits, with distinct repositories listed on their rows."""
    rows = commits.select(author().alias("author_email"), "commit", F.explode_outer(repo_list("repo_name")).alias("repo"))
    counted = rows.where(F.col("author_email").isNotNull()).groupBy("author_email").agg(
        F.count_distinct("commit").alias("commits"), F.count_distinct("repo").alias("repos")
    )
    return ranked(counted, "commits", "author_email", k)


def author_committer_split(commits: DataFrame) -> DataFrame:
    """Distinct commits whose rows show the same, a different, or an unknown committer."""
    a = author()
    c = normalized_email("committer_email")
    known = a.isNotNull() & c.isNotNull()
    per_commit = commits.groupBy("commit").agg(
        F.bool_or(known & (a == c)).alias("same"),
        F.bool_or(known & (a != c)).alias("different"),
        F.bool_or(~known).alias("unknown"),
    )
    return per_commit.agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if("same").alias("same_person"),
        F.count_if("different").alias("different_person"),
        F.count_if("unknown").alias("unknown"),
    )


def commit_timezone_counts(commits: DataFrame) -> DataFrame:
    """Distinct commits per author time-zone offset (minutes); NULL is a group."""
    return commits.groupBy("tz_offset").agg(F.count_distinct("commit").alias("commits"))


def commit_hour_weekday(commits: DataFrame) -> DataFrame:
    """Distinct commits per (ISO weekday, hour) of the author's local clock."""
    weekday, hour = weekday_hour(F.col("date_seconds"), F.coalesce("tz_offset", F.lit(0)))
    dated = commits.where(F.col("date_seconds").isNotNull())
    return dated.groupBy(weekday.alias("weekday"), hour.alias("hour")).agg(
        F.count_distinct("commit").alias("commits")
    )


def repo_activity_summary(commits: DataFrame) -> DataFrame:
    """Per repository: distinct commits, distinct authors, first and last author dates."""
    rows = commits.select(
        F.explode(repo_list("repo_name")).alias("repo_name"), "commit", author().alias("author"), "date_seconds"
    )
    return rows.groupBy("repo_name").agg(
        F.count_distinct("commit").alias("commits"),
        F.count_distinct("author").alias("authors"),
        F.min("date_seconds").alias("first_commit"),
        F.max("date_seconds").alias("last_commit"),
    )


def dormant_repos(commits: DataFrame, as_of: int = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Repositories whose latest author date is at or before ``as_of - days``."""
    rows = commits.where(F.col("date_seconds").isNotNull()).select(
        F.explode(repo_list("repo_name")).alias("repo_name"), "commit", "date_seconds"
    )
    per_repo = rows.groupBy("repo_name").agg(
        F.max("date_seconds").alias("last_commit"), F.count_distinct("commit").alias("commits")
    )
    return per_repo.where(F.col("last_commit") <= F.lit(cutoff(as_of, days)))


def language_activity(
    commits: DataFrame, langs: DataFrame, as_of: int = DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Per language: distinct recent commits and repositories of the repositories using it."""
    recent = commits.where(is_recent(as_of, days)).select(
        "commit", F.explode(repo_list("repo_name")).alias("repo_name")
    )
    joined = recent.join(repo_languages(langs), "repo_name")
    return joined.groupBy("language").agg(
        F.count_distinct("commit").alias("commits"), F.count_distinct("repo_name").alias("repos")
    )


def new_authors_per_year(commits: DataFrame) -> DataFrame:
    """Authors per UTC year of their first dated commit."""
    firsts = (
        commits.select(author().alias("author"), "date_seconds")
        .where(F.col("author").isNotNull() & F.col("date_seconds").isNotNull())
        .groupBy("author")
        .agg(F.min("date_seconds").alias("first"))
    )
    return firsts.groupBy(utc_year("first").alias("year")).agg(F.count(F.lit(1)).alias("new_authors"))


# Conventional-commit subject: letters, optional (scope), optional '!', then ': '.
CONVENTIONAL = r"^([A-Za-z]+)(\([^)]*\))?!?:\s"


def message_type(subject: str = "subject") -> Column:
    """``merge``, a lower-cased conventional-commit type, or ``other``."""
    s = F.col(subject)
    kind = F.regexp_extract(s, CONVENTIONAL, 1)
    return (
        F.when(s.startswith("Merge "), F.lit("merge"))
        .when(F.coalesce(kind, F.lit("")) != "", F.lower(kind))
        .otherwise(F.lit("other"))
    )


def commit_message_prefixes(commits: DataFrame) -> DataFrame:
    """Distinct commits per message convention."""
    return commits.groupBy(message_type().alias("type")).agg(F.count_distinct("commit").alias("commits"))


def commit_date_anomalies(commits: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Distinct (commit, reason) for untrustworthy dates."""
    d = F.col("date_seconds")
    cd = F.col("committer_date_seconds")
    reasons = F.array(
        F.when(d.isNull(), F.lit("missing_author_date")),
        F.when(d < F.lit(EARLIEST_TRUSTED), F.lit("before_2005")),
        F.when(d > F.lit(int(as_of)), F.lit("after_as_of")),
        F.when(d.isNotNull() & cd.isNotNull() & (cd < d), F.lit("committer_before_author")),
    )
    return (
        commits.select("commit", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
        .distinct()
    )


def approx_distinct_authors_per_repo(commits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per repository, with relative standard error ``rsd``.

    The sketches start as short lists, so the many repositories with few
    authors take little memory and are counted exactly.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    rows = commits.select(F.explode(repo_list("repo_name")).alias("repo_name"), author().alias("author")).where(
        F.col("author").isNotNull()
    )
    return rows.groupBy("repo_name").agg(F.hll_sketch_estimate(F.hll_sketch_agg("author", registers)).alias("authors"))


def language_trend_by_year(commits: DataFrame, langs: DataFrame) -> DataFrame:
    """Repositories per (UTC year of their first authored commit, language).

    A repository's first year is the smallest non-NULL author date over the
    commit rows listing it; repositories without a dated commit are left
    out.  Shows how the languages of newly started repositories shift.
    """
    joined = first_commit_years(commits).join(repo_languages(langs), "repo_name")
    return joined.groupBy("year", "language").agg(F.count(F.lit(1)).alias("repos"))


def commit_parent_counts(commits: DataFrame) -> DataFrame:
    """Distinct commits by shape: ``root`` (no parent), ``single``, ``merge`` (two) or ``octopus`` (more).

    Parents are the distinct ids in the parent text, united over a commit's rows.
    """
    per_commit = (
        commits.select("commit", F.explode_outer(parent_list("parent")).alias("p"))
        .groupBy("commit")
        .agg(F.count_distinct("p").alias("n"))
    )
    kind = (
        F.when(F.col("n") == 0, "root").when(F.col("n") == 1, "single").when(F.col("n") == 2, "merge").otherwise("octopus")
    )
    return per_commit.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("commits"))


def first_commit_years(commits: DataFrame) -> DataFrame:
    """``(repo_name, year)``: UTC year of each repository's first authored commit."""
    firsts = (
        commits.select(F.explode(repo_list("repo_name")).alias("repo_name"), "date_seconds")
        .groupBy("repo_name")
        .agg(F.min("date_seconds").alias("first"))
        .where(F.col("first").isNotNull())
    )
    return firsts.select("repo_name", utc_year("first").alias("year"))


def build_tool_trend_by_year(commits: DataFrame, files: DataFrame) -> DataFrame:
    """Repositories per (UTC year of their first authored commit, build tool).

    Shows which build tools newly started repositories adopt over time; the
    tool matches are those of the build-tool report.
    """
    joined = build_tool_repos(files).join(first_commit_years(commits), "repo_name")
    return joined.groupBy("year", "tool").agg(F.count(F.lit(1)).alias("repos"))


def repo_bus_factor(commits: DataFrame) -> DataFrame:
    """The fewest authors with half of each repository's commits: ``(repo_name, commits, authors, bus_factor)``.

    Authors with the same number of commits are counted together.  A
    repository has few such numbers, so its authors are never sorted.
    """
    pairs = commits.select(F.explode(repo_list("repo_name")).alias("repo_name"), author().alias("author"), "commit")
    per_author = pairs.where(F.col("author").isNotNull()).distinct().groupBy("repo_name", "author").agg(F.count(F.lit(1)).alias("each"))
    levels = per_author.groupBy("repo_name", "each").agg(F.count(F.lit(1)).alias("people"))
    repo = Window.partitionBy("repo_name")
    busier = repo.orderBy(F.col("each").desc()).rowsBetween(Window.unboundedPreceding, -1)
    zero, done = F.lit(0).cast("bigint"), F.col("each") * F.col("people")
    levels = levels.select(
        "each", "people", "repo_name", F.sum(done).over(repo).alias("commits"), F.sum("people").over(repo).alias("authors"),
        F.coalesce(F.sum(done).over(busier), zero).alias("before"), F.coalesce(F.sum("people").over(busier), zero).alias("leaders"),
    )
    needed = F.ceil((F.col("commits") - 2 * F.col("before")) / (2 * F.col("each")))
    half = levels.where("2 * before < commits and 2 * (before + each * people) >= commits")
    return half.select("repo_name", "commits", "authors", (F.col("leaders") + needed).cast("bigint").alias("bus_factor"))


def author_retention(commits: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """How many of each year's new authors are active in later years: ``(first_year, years_later, authors, share)``.

    Each author is reduced to the set of their active years.  Dates before
    2005 or after ``as_of`` are not trusted.
    """
    trusted = F.col("date_seconds").between(EARLIEST_TRUSTED, int(as_of))
    dated = commits.where(trusted & author().isNotNull()).select(author().alias("author"), utc_year("date_seconds").alias("year"))
    years = dated.groupBy("author").agg(F.collect_set("year").alias("years"))
    active = years.select(F.array_min("years").alias("first_year"), F.explode("years").alias("year"))
    counted = active.groupBy("first_year", (F.col("year") - F.col("first_year")).alias("years_later")).agg(F.count(F.lit(1)).alias("authors"))
    everyone = F.max("authors").over(Window.partitionBy("first_year"))  # all are active in their first year
    return counted.withColumn("share", F.col("authors") / everyone)
