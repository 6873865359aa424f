"""Jobs that write: cleaning into tables, ingesting exports, cutting extracts,
CSV round trips, merging commit exports, and the resumable run of all reports.

Every write goes through Spark's commit protocol: files land in a staging
folder and the output is committed (``_SUCCESS``) only at the end, so a
stopped job leaves no half-written result that a rerun would trust.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from codecensus import schemas
from codecensus.functions.text import strip_whitespace
from codecensus.operators import activity, cleaning, dependencies, files, guides, languages, licenses, words
from codecensus.operators.graph import commit_repos
from codecensus.session import checkpoint_root, path_exists, work_dir
from codecensus.sources.csv_records import read_csv
from codecensus.sources.results import read_result, write_result, write_table
from codecensus.sources.tables import read_table, table_path

TABLES = ("languages", "licenses", "files", "contents", "commits")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark output at ``path`` was committed."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# Cleaning into tables ---------------------------------------------------------

def write_clean_languages(spark: SparkSession, raw_root: str, out_path: str, fmt: str = "parquet") -> DataFrame:
    """Clean the language export into ``out_path`` (Parquet) and return the stored table.

    Rerunnable: a second run replaces the table with the same rows.  The
    input is never overwritten.
    """
    source = table_path(raw_root, "languages", fmt)
    cleaned = cleaning.clean_languages(read_table(spark, raw_root, "languages", fmt))
    write_table(cleaned, out_path, inputs=(source,))
    return spark.read.schema(schemas.CLEAN_LANGUAGES).parquet(out_path)


def write_clean_commits(
    spark: SparkSession, raw_root: str, out_path: str, quarantine_path: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Clean the commit export into ``out_path``; optionally store unreadable records apart.

    Every input row is kept in the cleaned table.  With ``quarantine_path``,
    each unreadable author or committer record is also written there with
    its role and reason.
    """
    source = table_path(raw_root, "commits", fmt)
    raw = read_table(spark, raw_root, "commits", fmt)
    write_table(cleaning.clean_commits(raw, for_filtering=False), out_path, inputs=(source,))
    if quarantine_path:
        write_table(cleaning.identity_quarantine(raw), quarantine_path, inputs=(source,))
    return spark.read.schema(schemas.CLEAN_COMMITS).parquet(out_path)


def commit_identity_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Clean commits into a fresh folder and return the quarantined records."""
    out = work_dir(spark, "clean-commits")
    write_clean_commits(spark, root, f"{out}/commits", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def clean_languages_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write cleaned languages as CSV (lists in Python notation) and read them back typed."""
    out = f"{work_dir(spark, 'languages-csv')}/languages"
    cleaned = cleaning.clean_languages(read_table(spark, root, "languages"))
    write_table(cleaned, out, fmt="csv")
    return read_result(spark, out, schemas.CLEAN_LANGUAGES)


def _stored_reports(langs: DataFrame, contents: DataFrame, commits: DataFrame) -> DataFrame:
    """Four rankings with their default parameters as one table: ``(report, name, count)``."""
    found = {
        "top_languages": languages.top_languages(langs),
        "top_single_languages": languages.top_single_languages(langs),
        "most_active_repos": activity.most_active_repos(commits),
        "top_dependencies": dependencies.top_dependencies(contents, langs),
    }
    rows = [df.toDF("name", "count").select(F.lit(report).alias("report"), "name", "count") for report, df in found.items()]
    return reduce(DataFrame.union, rows)


def reports_on_cleaned_tables(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Store the cleaned tables as CSV and as Parquet, and run reports on each.

    Tables are stored as ``<out_root>/<format>/<table>`` and read back by
    column name; an absent column raises an error.  Returns ``(format, report,
    rank, name, count)``.
    """
    cleaned = {
        "languages": (cleaning.clean_languages(read_table(spark, root, "languages")), schemas.CLEAN_LANGUAGES),
        "commits": (cleaning.clean_commits(read_table(spark, root, "commits"), for_filtering=False), schemas.CLEAN_COMMITS),
    }
    # CSV files are written from the stored columns, so that the exports are decoded once.
    stored: dict[str, dict[str, DataFrame]] = {"csv": {}, "columnar": {}}
    for name, (table, schema) in cleaned.items():
        for label, fmt in (("columnar", "parquet"), ("csv", "csv")):
            path = write_table(table, f"{out_root.rstrip('/')}/{label}/{name}", fmt=fmt, inputs=(table_path(root, name),))
            stored[label][name] = table = read_result(spark, path, schema, fmt)
    contents = read_table(spark, root, "contents")
    results = [_stored_reports(t["languages"], contents, t["commits"]).withColumn("format", F.lit(label)) for label, t in stored.items()]
    order = Window.partitionBy("format", "report").orderBy(F.col("count").desc(), F.col("name").asc_nulls_last())
    return results[0].union(results[1]).select("format", "report", F.row_number().over(order).alias("rank"), "name", "count")


def reports_on_cleaned_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the reports on cleaned tables that are stored in a fresh folder."""
    return reports_on_cleaned_tables(spark, root, work_dir(spark, "cleaned"))


def repository_catalog(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Store the catalog of all repositories under ``path`` and return it."""
    commits = cleaning.clean_commits(read_table(spark, root, "commits"), roles=("author",))
    tables = [read_table(spark, root, name) for name in ("licenses", "files", "contents")]
    catalog = guides.repository_catalog(cleaning.clean_languages(read_table(spark, root, "languages")), *tables, commits)
    write_table(catalog, path, inputs=tuple(table_path(root, name) for name in TABLES))
    return spark.read.schema(catalog.schema).parquet(path)


def repository_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the catalog of all repositories in a fresh folder and return it."""
    return repository_catalog(spark, root, f"{work_dir(spark, 'catalog')}/repositories")


def code_search(spark: SparkSession, root: str, path: str, query: str = "json cache") -> DataFrame:
    """The 20 sampled files that fit ``query`` best, by the index under ``path``.

    The first search stores the index there; later ones only read it.
    """
    if not is_complete(spark, f"{path}/files"):  # written last
        words.store_search_index(read_table(spark, root, "contents"), path)
    return words.search_code(spark, path, query)


def code_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Index the sampled files in a fresh folder and search them."""
    return code_search(spark, root, work_dir(spark, "code_index"))


# Ingest and extracts ------------------------------------------------------------

def _bad_row(table: str) -> F.Column:
    bad = F.lit(False)
    for c in schemas.REQUIRED[table]:
        bad = bad | F.coalesce(strip_whitespace(F.col(c)) == "", F.lit(True))
    for c in schemas.GIT_IDS.get(table, ()):
        bad = bad | ~F.coalesce(F.col(c).rlike(r"^[0-9a-f]{40}\z"), F.lit(False))
    return bad


def ingest_exports(spark: SparkSession, raw_root: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Load the five exports with declared schemas and store them as Parquet.

    Rows lacking an identifying field (or with a malformed git id) go to
    ``<out_root>/<table>/status=quarantined``, the rest to
    ``status=stored``; one scan and one write per table, and the counts are
    read from the written files' footers.  Returns
    ``(table_name, rows_read, rows_written, rows_quarantined)``.
    """
    rows = []
    for table in TABLES:
        df = read_table(spark, raw_root, table, fmt)
        flagged = df.withColumn("status", F.when(_bad_row(table), "quarantined").otherwise("stored"))
        path = f"{out_root.rstrip('/')}/{table}"
        write_table(flagged, path, inputs=(table_path(raw_root, table, fmt),), partition_by=("status",))
        # Every row read lands in exactly one status partition of the single
        # write, so the counts come from the committed Parquet footers.
        written = spark.read.parquet(path)
        stored = written.where(F.col("status") == "stored").count()
        quarantined = written.where(F.col("status") == "quarantined").count()
        rows.append((table, stored + quarantined, stored, quarantined))
    return _summary(spark, rows, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint")


def ingest_exports_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the exports under ``root`` into a fresh folder and return the counts."""
    return ingest_exports(spark, root, work_dir(spark, "ingest"))


def import_csv_exports(spark: SparkSession, csv_root: str, out_root: str) -> None:
    """Store the five CSV exports ``<csv_root>/<table>.csv`` as ``<out_root>/<table>.parquet``.

    Tables keep all rows and their declared column names and types; columns
    are found by name in any order.  Text is stored as it is, line breaks
    included, and an empty cell is NULL.
    """
    for table in TABLES:
        write_table(read_table(spark, csv_root, table, "csv"), table_path(out_root, table), inputs=(table_path(csv_root, table, "csv"),))


def test_extract(spark: SparkSession, raw_root: str, out_root: str, n: int = 1000, fmt: str = "parquet") -> DataFrame:
    """Cut at most ``n`` unchanged rows of every table into ``<out_root>/<table>.csv``.

    Which rows is left to Spark (``limit``), which reads only as many input
    splits as it needs.  Returns ``(table_name, rows)``.
    """
    rows = []
    for table in TABLES:
        path = table_path(out_root, table, "csv")
        part = read_table(spark, raw_root, table, fmt).limit(int(n))
        write_table(part.coalesce(1), path, fmt="csv", inputs=(table_path(raw_root, table, fmt),))
        back = read_table(spark, out_root, table, "csv")
        rows.append((table, back.count()))
    return _summary(spark, rows, "table_name string, rows bigint")


def test_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Cut extracts of the exports under ``root`` into a fresh folder and return their sizes."""
    return test_extract(spark, root, work_dir(spark, "extract"))


# Merging commit exports ---------------------------------------------------------

def merge_commit_export(spark: SparkSession, export: DataFrame, table_path_: str, export_name: str) -> None:
    """Upsert one commit export into a table keyed by commit id.

    The table keeps one partition per export holding that export's
    ``(commit, repo_names, rows)``; merging an export replaces only its own
    partition, so merging the same export again changes nothing, and a later
    export that lists more repositories extends the merged lists.
    """
    per_commit = commit_repos(export).withColumn("export", F.lit(export_name))
    (
        per_commit.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export")
        .parquet(table_path_)
    )


def merged_commits(spark: SparkSession, table_path_: str) -> DataFrame:
    """The merged view of a commit table: ``(commit, repo_names, rows)``."""
    stored = spark.read.parquet(table_path_)
    return stored.groupBy("commit").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("repo_names")))).alias("repo_names"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def merge_commit_exports(spark: SparkSession, root: str) -> DataFrame:
    """Merge the commit export into a fresh commit table and return its merged view."""
    path = f"{work_dir(spark, 'commit-table')}/commits"
    merge_commit_export(spark, read_table(spark, root, "commits"), path, "export-1")
    return merged_commits(spark, path)


# All reports --------------------------------------------------------------------

def report_plan(
    langs: DataFrame,
    licenses_df: DataFrame,
    files_df: DataFrame,
    contents_df: DataFrame,
    commits: DataFrame,
    language: str = "C",
    dependency_language: str = "Python",
    as_of: int = activity.DEFAULT_AS_OF,
) -> list[tuple[str, Callable[[], DataFrame]]]:
    """Every published report with its result name, each built on demand.

    The four file-listing reports share one per-repository profile of the
    file table, checkpointed the first time one of them is needed, so the
    largest table is scanned at most once.
    """
    shared: dict[str, dict[str, DataFrame]] = {}

    def from_profile(name: str) -> Callable[[], DataFrame]:
        def build() -> DataFrame:
            if "profile" not in shared:
                flags = files.repo_file_flags(files_df).checkpoint(eager=True)
                shared["profile"] = files.reports_from_flags(flags)
            return shared["profile"][name]

        return build

    return [
        ("top_15_languages", lambda: languages.top_languages(langs, 15)),
        ("top_5_single_languages", lambda: languages.top_single_languages(langs, 5)),
        ("mul_lang_stats", lambda: languages.multi_language_stats(langs)),
        (f"mul_lang_combinations_{language}", lambda: languages.language_combinations(langs, language, 25)),
        ("top_5_licenses", lambda: licenses.top_licenses(licenses_df, 5)),
        ("main_vs_master", from_profile("main_vs_master")),
        ("repos_readme", from_profile("readme_coverage")),
        ("repos_with_markdown", from_profile("markdown_coverage")),
        ("top_build_tools_used", from_profile("build_tool_usage")),
        ("most_active_repos", lambda: activity.most_active_repos(commits, as_of)),
        (
            f"top_5_dependencies_{dependency_language}",
            lambda: dependencies.top_dependencies(contents_df, langs, dependency_language, 5),
        ),
    ]


def _input_state(spark: SparkSession, raw_root: str, fmt: str) -> str:
    """A short text that changes when a file of the exports is added, removed or rewritten."""
    paths = [table_path(raw_root, name, fmt) for name in TABLES]
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = listed.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{state[0]} files, {state[1]}"


def run_all_reports(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    fmt: str = "parquet",
    language: str = "C",
    dependency_language: str = "Python",
    as_of: int = activity.DEFAULT_AS_OF,
) -> DataFrame:
    """Clean the exports, then write every report under ``<out_root>/results/<name>``.

    Each output counts as done once committed for the same input files and
    ``as_of``, which ``<out_root>/made_from/<name>`` records; a rerun skips
    finished outputs and redoes the rest, replacing only those.  Reports read
    the cleaned Parquet tables, so nested text is decoded once for all of
    them.  Returns ``(report, rows)`` for the eleven results.
    """
    out_root = out_root.rstrip("/")
    clean_langs = f"{out_root}/clean/languages"
    clean_commits = f"{out_root}/clean/commits"
    state = _input_state(spark, raw_root, fmt)

    def note(record: str, made_from: str) -> None:
        spark.createDataFrame([(made_from,)], "value string").coalesce(1).write.mode("overwrite").text(record)

    def make(name: str, path: str, made_from: str, write: Callable[[], object]) -> None:
        record = f"{out_root}/made_from/{name}"
        if is_complete(spark, record):
            if is_complete(spark, path) and spark.read.text(record).first()[0] == made_from:
                return
            note(record, "unfinished")
        write()
        note(record, made_from)

    make("languages", clean_langs, state, lambda: write_clean_languages(spark, raw_root, clean_langs, fmt))
    make("commits", clean_commits, state, lambda: write_clean_commits(spark, raw_root, clean_commits, fmt=fmt))
    checkpoint_root(spark)
    langs = spark.read.schema(schemas.CLEAN_LANGUAGES).parquet(clean_langs)
    commits = spark.read.schema(schemas.CLEAN_COMMITS).parquet(clean_commits)
    plan = report_plan(
        langs,
        read_table(spark, raw_root, "licenses", fmt),
        read_table(spark, raw_root, "files", fmt),
        read_table(spark, raw_root, "contents", fmt),
        commits,
        language,
        dependency_language,
        as_of,
    )
    results = f"{out_root}/results"
    summary = []
    for name, build in plan:
        path = f"{results}/{name}"
        make(name, path, f"{state}, as of {as_of}", lambda: write_result(build(), results, name))
        count = read_csv(spark, path).count()
        summary.append((name, count))
    return _summary(spark, summary, "report string, rows bigint")


def run_all_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Run every published report over ``root`` into a fresh folder."""
    return run_all_reports(spark, root, work_dir(spark, "reports"))
