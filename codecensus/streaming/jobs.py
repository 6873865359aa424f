"""Streaming versions of the cleaning and report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codecensus import schemas
from codecensus.functions.dates import utc_date
from codecensus.operators import activity, cleaning
from codecensus.operators.files import BUILD_MARKERS, marker_matches
from codecensus.operators.ranking import ranked
from codecensus.session import is_folder, path_exists, work_dir
from codecensus.sources.tables import read_table


def read_stream(
    spark: SparkSession,
    source: str,
    table: str,
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream the files of export ``table`` found in folder ``source``.

    With ``file_name`` only files of that name are read (a folder holding
    several exports); otherwise every file in the folder is.  The declared
    schema is bound by column name.
    """
    reader = spark.readStream.schema(schemas.RAW[table]).format(fmt)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source)


def _run(writer, available_now: bool = True) -> None:
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def _overwrite_each_batch(path: str, shape=None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(path)

    return write


def stream_clean_commits(
    spark: SparkSession, source: str, table: str, checkpoint: str, file_name: str | None = None, **read
) -> DataFrame:
    """Clean commit rows as they arrive and append them to the Parquet table ``table``.

    The file sink records each committed batch in its log, so a restart from
    ``checkpoint`` neither loses nor repeats rows.  Returns the table.
    """
    cleaned = cleaning.clean_commits(read_stream(spark, source, "commits", file_name, **read), for_filtering=False)
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table)
    _run(writer.outputMode("append"))
    return spark.read.schema(schemas.CLEAN_COMMITS).parquet(table)


def stream_daily_commits(
    spark: SparkSession, source: str, result: str, checkpoint: str, file_name: str | None = None, **read
) -> DataFrame:
    """Distinct commits per UTC day of the author date, ignoring repeated deliveries.

    Rows are de-duplicated on (day, commit) in state across batches, and no
    row is dropped for lateness; each batch rewrites the small per-day
    result.  Dates too far off for a calendar day count nowhere.
    """
    rows = cleaning.clean_commits(read_stream(spark, source, "commits", file_name, **read), roles=("author",))
    days = (
        rows.select(utc_date("date_seconds").alias("day"), "commit")
        .where(F.col("day").isNotNull())
        .dropDuplicates(["day", "commit"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("commits"))
    )
    writer = days.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    _run(writer.foreachBatch(_overwrite_each_batch(result)))
    return spark.read.parquet(result)


def stream_most_active_repos(
    spark: SparkSession,
    source: str,
    result: str,
    checkpoint: str,
    as_of: int = activity.DEFAULT_AS_OF,
    days: int = activity.DEFAULT_DAYS,
    k: int = 25,
    file_name: str | None = None,
    **read,
) -> DataFrame:
    """Keep recent-commit counts per repo_name text in state and the top ``k`` up to date.

    Recency uses the pinned ``as_of``, so counts only grow.  The stream runs
    in update mode: each batch emits just the groups it changed, and the new
    ranking is the top ``k`` of the previous ranking and those groups, which
    is exact because an unchanged group cannot overtake the previous k-th.
    Every batch writes a ranking of its own (``batch=<id>``) from the one
    before it, so a stop at any point loses nothing and a replayed batch gives
    the same ranking.
    """
    rows = cleaning.clean_commits(read_stream(spark, source, "commits", file_name, **read), roles=("author",))
    counts = rows.where(activity.is_recent(as_of, days)).groupBy("repo_name").agg(F.count(F.lit(1)).alias("count"))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        earlier = session.createDataFrame([], "repo_name string, count bigint")
        if epoch_id:
            if not path_exists(session, f"{result}/batch={epoch_id - 1}/_SUCCESS"):
                raise FileNotFoundError(f"the ranking of batch {epoch_id - 1} is gone from {result}; start anew with a new checkpoint")
            earlier = session.read.parquet(f"{result}/batch={epoch_id - 1}")
        merged = batch.unionByName(earlier).groupBy("repo_name").agg(F.max("count").alias("count"))
        top = ranked(merged, "count", "repo_name", k).collect()
        top = session.createDataFrame(top, "repo_name string, count bigint")
        top.write.mode("overwrite").parquet(f"{result}/batch={epoch_id}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    _run(writer.foreachBatch(merge))
    rankings = spark.read.parquet(result)
    last = rankings.agg(F.max("batch")).first()[0]
    latest = rankings.where(F.col("batch") == last).drop("batch") if last is not None else rankings.drop("batch")
    return ranked(latest, "count", "repo_name", k)


def stream_windowed_commits(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    window: str = "1 hour",
    lateness: str = "6 hours",
    until: int = activity.DEFAULT_AS_OF,
    untrusted: str | None = None,
    file_name: str | None = None,
    **read,
) -> DataFrame:
    """Commits per event-time window, emitted once the watermark passes the window.

    Event time is the committer date, in whose order the export arrives.  The
    watermark trails the latest one seen by ``lateness``; rows older than that
    are dropped, a commit delivered again within the bound counts once, and
    finished windows are appended to the table ``table`` exactly once.  Dates
    before 1970 or after ``until`` can't be true and would carry the watermark
    away; such rows are left out, and kept in the table ``untrusted`` if one is
    named.  Returns ``(window_start, window_end, commits)``.
    """
    rows = cleaning.clean_commits(read_stream(spark, source, "commits", file_name, **read), roles=("committer",))
    dated = rows.where(F.col("committer_date_seconds").isNotNull())
    sound = F.col("committer_date_seconds").between(0, until)
    if untrusted:
        aside = dated.where(~sound).select("commit", "committer_date_seconds").writeStream.format("parquet")
        _run(aside.option("checkpointLocation", f"{checkpoint}-untrusted").option("path", untrusted))
    timed = dated.where(sound).select(F.timestamp_seconds("committer_date_seconds").alias("ts"), "commit")
    counts = (
        timed.withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["commit"])
        .groupBy(F.window("ts", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("commits"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "commits")
    )
    writer = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    _run(writer.option("path", table))
    return spark.read.parquet(table)


def stream_languages_upsert(
    spark: SparkSession, source: str, table: str, checkpoint: str, file_name: str | None = None, **read
) -> DataFrame:
    """Upsert cleaned language rows into a table keyed by repo_name.

    Each batch is stored as its own partition (``batch=<id>``), overwritten
    if the batch is replayed, and the table's view keeps the row of the
    latest batch per repository.  Returns that view.
    """
    cleaned = cleaning.clean_languages(read_stream(spark, source, "languages", file_name, **read))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch.dropDuplicates(["repo_name"]).write.mode("overwrite").parquet(f"{table}/batch={epoch_id}")

    writer = cleaned.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    _run(writer)
    return upserted_languages(spark, table)


def upserted_languages(spark: SparkSession, table: str) -> DataFrame:
    """Current rows of an upserted language table: the latest batch per repo_name."""
    stored = spark.read.parquet(table)
    latest = stored.groupBy("repo_name").agg(
        F.max_by(F.struct("language_name", "language_bytes"), "batch").alias("row")
    )
    return latest.select("repo_name", "row.language_name", "row.language_bytes")


def stream_build_tool_usage(
    spark: SparkSession,
    source: str,
    result: str,
    checkpoint: str,
    markers: tuple[str, ...] = BUILD_MARKERS,
    file_name: str | None = None,
    **read,
) -> DataFrame:
    """Repositories per build-tool marker over a stream of file rows.

    Matched (tool, repository) pairs are kept in de-duplication state, so a
    repository whose rows arrive in several batches counts once.  Each batch
    rewrites the fourteen-row result, unused markers at 0.
    """
    rows = read_stream(spark, source, "files", file_name, **read)
    pairs = rows.select(F.explode(marker_matches("path", markers)).alias("tool"), "repo_name").dropDuplicates(
        ["tool", "repo_name"]
    )
    counts = pairs.groupBy("tool").agg(F.count(F.lit(1)).alias("n"))
    tools = tuple(dict.fromkeys(markers))

    def shape(batch: DataFrame) -> DataFrame:
        # An aggregate reads every partition of the batch, which commits its state; a join may skip some.
        unused = batch.sparkSession.createDataFrame([(t, 0) for t in tools], "tool string, n bigint")
        return batch.unionByName(unused).groupBy("tool").agg(F.max("n").alias("count_repos"))

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    _run(writer.foreachBatch(_overwrite_each_batch(result, shape)))
    return spark.read.parquet(result).orderBy(F.col("count_repos").desc(), F.col("tool").asc())


# Jobs over an export folder, each in a fresh output folder -----------------------

def _export(spark: SparkSession, root: str, table: str) -> dict[str, str | None]:
    """Where a stream finds an export: its folder of part files, or its single file under ``root``."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    if is_folder(spark, path):
        return {"source": path, "file_name": None}
    return {"source": root, "file_name": f"{table}.parquet"}


def _fresh(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_clean_commits_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``root``'s commit export through the cleaner into a fresh table."""
    out, ckpt = _fresh(spark, "stream-clean-commits")
    return stream_clean_commits(spark, table=out, checkpoint=ckpt, **_export(spark, root, "commits"))


def stream_daily_commits_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``root``'s commit export into distinct commits per day."""
    out, ckpt = _fresh(spark, "stream-daily-commits")
    return stream_daily_commits(spark, result=out, checkpoint=ckpt, **_export(spark, root, "commits"))


def stream_most_active_repos_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``root``'s commit export into the running most-active ranking."""
    out, ckpt = _fresh(spark, "stream-most-active")
    return stream_most_active_repos(spark, result=out, checkpoint=ckpt, **_export(spark, root, "commits"))


def latest_sound_date(commits: DataFrame, days: int = 30) -> int:
    """The date up to which committer dates of an export can be true.

    It lies some days after all but the latest hundredth of them, among which
    are dates that clocks got wrong.
    """
    dated = cleaning.clean_commits(commits, roles=("committer",))
    last = dated.agg(F.percentile_approx("committer_date_seconds", 0.99)).first()[0]
    return (last or 0) + days * 86400


def stream_windowed_commits_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``root``'s commit export into watermarked hourly commit counts; untrusted dates go to a table beside them."""
    out, ckpt = _fresh(spark, "stream-windowed-commits")
    until = latest_sound_date(read_table(spark, root, "commits"))
    return stream_windowed_commits(
        spark, table=out, checkpoint=ckpt, until=until, untrusted=f"{out}-untrusted", **_export(spark, root, "commits")
    )


def stream_languages_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``root``'s language export into an upserted cleaned table."""
    out, ckpt = _fresh(spark, "stream-languages")
    return stream_languages_upsert(spark, table=out, checkpoint=ckpt, **_export(spark, root, "languages"))


def stream_build_tool_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``root``'s file listing into running build-tool adoption counts."""
    out, ckpt = _fresh(spark, "stream-build-tools")
    return stream_build_tool_usage(spark, result=out, checkpoint=ckpt, **_export(spark, root, "files"))


def compact_languages(spark: SparkSession, table: str, out: str) -> DataFrame:
    """Write the current rows of an upserted language table to ``out`` as one batch.

    The upsert table gains one partition per batch and is read by taking the
    latest batch per repository; compacting it into a fresh folder keeps
    reads cheap.  The result is laid out as batch -1, before any batch of a
    stream, so it can take further upserts from a stream with a new checkpoint.
    """
    current = upserted_languages(spark, table).withColumn("batch", F.lit(-1).cast("long"))
    current.write.mode("overwrite").partitionBy("batch").parquet(out)
    return upserted_languages(spark, out)
