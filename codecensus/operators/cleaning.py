"""Cleaning of the raw language and commit exports.

Both cleaners are narrow projections: no shuffle, one output row per input
row, and no row can abort the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus import schemas
from codecensus.functions.identity import with_identity
from codecensus.functions.languages import parse_language_list, parse_language_record, record_bytes, record_names


def clean_languages(raw: DataFrame) -> DataFrame:
    """``(repo_name, language)`` record text -> ``(repo_name, language_name, language_bytes)``.

    The parsed record passes through a one-row generator, so a filter on the
    decoded lists stops there instead of parsing the text a second time;
    names and bytes are derived after it and pruned when unused.
    """
    parsed = raw.select("repo_name", F.explode_outer(F.array(parse_language_record("language"))).alias("_record"))
    record = F.col("_record")
    return parsed.select(
        "repo_name",
        record_names(record).alias("language_name"),
        record_bytes(record).alias("language_bytes"),
    )


def language_lists(languages: DataFrame) -> DataFrame:
    """Accept raw or cleaned language tables and return ``(repo_name, language_name, language_bytes)``.

    Raw record text is decoded; a cleaned table read from CSV has its list
    text decoded; an already typed table passes through.
    """
    cols = set(languages.columns)
    if "language_name" not in cols:
        return clean_languages(languages)
    names = F.col("language_name")
    if languages.schema["language_name"].dataType.simpleString() == "string":
        names = parse_language_list(names)
    sizes = F.col("language_bytes") if "language_bytes" in cols else F.lit(None).cast("array<bigint>")
    return languages.select("repo_name", names.alias("language_name"), sizes.alias("language_bytes"))


ROLE_COLUMNS = {"author": schemas.AUTHOR_COLUMNS, "committer": schemas.COMMITTER_COLUMNS}


def clean_commits(
    raw: DataFrame, roles: tuple[str, ...] = ("author", "committer"), for_filtering: bool = True
) -> DataFrame:
    """Flatten the author and committer JSON into twelve typed identity columns.

    Other columns are kept as stored; the raw ``author`` and ``committer``
    text is dropped.  A report that reads only author fields passes
    ``roles=("author",)`` and never parses the committer record.  With
    ``for_filtering`` (the default) filters on decoded fields stay above the
    parse; a job that only writes the cleaned rows passes False.
    """
    out = raw.select(*schemas.COMMIT_KEEP, *roles)
    for role in roles:
        out = with_identity(out, role, role, ROLE_COLUMNS[role], barrier=for_filtering)
    names = [c for c in schemas.CLEAN_COMMITS.fieldNames() if c in schemas.COMMIT_KEEP or any(c in ROLE_COLUMNS[r] for r in roles)]
    return out.select(*names)


def commit_lists(commits: DataFrame) -> DataFrame:
    """Accept raw or cleaned commit tables and return the cleaned form."""
    return commits if "date_seconds" in commits.columns else clean_commits(commits)


def identity_quarantine(raw: DataFrame) -> DataFrame:
    """One row per unreadable author or committer record: ``(commit, role, reason)``.

    ``reason`` is ``null`` for a NULL cell, ``malformed`` for text that is not
    strict JSON and ``incomplete`` for JSON that lacks the wrapper key, a
    required key, or an object-valued ``date``.
    """
    base = raw.select("commit", "author", "committer")
    names = ("_n", "_e", "_t", "_z", "_s", "_ns")
    base = with_identity(base, "author", "author", names, problem="author_problem")
    base = with_identity(base.drop(*names), "committer", "committer", names, problem="committer_problem")
    roles = F.array(
        F.struct(F.lit("author").alias("role"), F.col("author_problem").alias("reason")),
        F.struct(F.lit("committer").alias("role"), F.col("committer_problem").alias("reason")),
    )
    return (
        base.select("commit", F.explode(roles).alias("r"))
        .where(F.col("r.reason").isNotNull())
        .select("commit", F.col("r.role").alias("role"), F.col("r.reason").alias("reason"))
    )
