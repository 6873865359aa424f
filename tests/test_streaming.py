"""Streaming jobs: the drained result equals the batch report, and a restart
from the checkpoint after more files arrive neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
from datetime import timezone

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from codecensus.plans import jobs
from codecensus.operators.cleaning import clean_commits
from codecensus.sources.tables import read_table
from codecensus.streaming import jobs as streams
from tests.compare import same_rows
from tests.conftest import data_root


def split_export(scratch_dir, table, parts=3):
    """Write the odd table as several files in a source folder, oldest first."""
    frame = pd.read_parquet(data_root() / "odd" / f"{table}.parquet")
    folder = os.path.join(scratch_dir, "source")
    os.makedirs(folder, exist_ok=True)
    size = -(-len(frame) // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(scratch_dir, f"{table}-{i}.parquet")
        frame.iloc[i * size:(i + 1) * size].to_parquet(path)
        paths.append(path)
    return folder, paths


def release(folder, path):
    shutil.copy(path, os.path.join(folder, os.path.basename(path)))


def test_clean_commits_stream_resumes(spark, scratch_dir):
    folder, paths = split_export(scratch_dir, "commits")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    release(folder, paths[0])
    streams.stream_clean_commits(spark, folder, out, ckpt, max_files_per_trigger=1)
    for p in paths[1:]:
        release(folder, p)
    got = streams.stream_clean_commits(spark, folder, out, ckpt, max_files_per_trigger=1).collect()
    want = jobs.clean_commits(spark, str(data_root() / "odd")).collect()
    ok, why = same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    assert ok, why


def test_daily_and_ranking_streams_match_batch(spark, scratch_dir):
    folder, paths = split_export(scratch_dir, "commits")
    for p in paths:
        release(folder, p)
    odd = str(data_root() / "odd")
    daily = streams.stream_daily_commits(
        spark, folder, os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "c1"), max_files_per_trigger=1
    ).collect()
    from codecensus.functions.dates import utc_date
    from pyspark.sql import functions as F

    want = (
        jobs.clean_commits(spark, odd).where("date_seconds is not null")
        .groupBy(utc_date("date_seconds").alias("day")).agg(F.count_distinct("commit")).collect()
    )
    ok, why = same_rows([tuple(r) for r in daily], [tuple(r) for r in want])
    assert ok, why
    top = streams.stream_most_active_repos(
        spark, folder, os.path.join(scratch_dir, "top"), os.path.join(scratch_dir, "c2"), max_files_per_trigger=1
    ).collect()
    ok, why = same_rows([tuple(r) for r in top], [tuple(r) for r in jobs.most_active_repos(spark, odd).collect()], ordered=True)
    assert ok, why


def test_build_tool_stream_counts_repos_once(spark, scratch_dir):
    folder, paths = split_export(scratch_dir, "files", parts=4)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    release(folder, paths[0])
    streams.stream_build_tool_usage(spark, folder, out, ckpt, max_files_per_trigger=1)
    for p in paths[1:]:
        release(folder, p)
    got = streams.stream_build_tool_usage(spark, folder, out, ckpt, max_files_per_trigger=1).collect()
    want = jobs.build_tool_usage(spark, str(data_root() / "odd")).collect()
    ok, why = same_rows([tuple(r) for r in got], [tuple(r) for r in want], ordered=True)
    assert ok, why


def test_build_tool_stream_keeps_state_of_every_partition(spark, scratch_dir):
    """With more partitions than tools and a large listing, partitions without a tool must be committed too."""
    folder, out, ckpt = (os.path.join(scratch_dir, name) for name in ("source", "out", "ckpt"))
    os.makedirs(folder)
    # A listing too large to be broadcast.
    settings = {"spark.sql.shuffle.partitions": "12", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for batch in range(2):
            rows = [(f"a/{batch}", "Makefile"), ("a/both", "pom.xml")]
            pd.DataFrame(rows, columns=["repo_name", "path"]).to_parquet(os.path.join(folder, f"{batch}.parquet"))
            got = streams.stream_build_tool_usage(spark, folder, out, ckpt, markers=("Makefile", "pom.xml", "build.sh")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [tuple(r) for r in got] == [("Makefile", 2), ("pom.xml", 1), ("build.sh", 0)]


def test_languages_upsert_replay(spark, scratch_dir):
    folder, paths = split_export(scratch_dir, "languages")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for p in paths:
        release(folder, p)
    got = streams.stream_languages_upsert(spark, folder, out, ckpt, max_files_per_trigger=1).collect()
    again = streams.stream_languages_upsert(spark, folder, out, ckpt, max_files_per_trigger=1).collect()
    want = jobs.clean_languages(spark, str(data_root() / "odd")).dropDuplicates(["repo_name"]).collect()
    ok, why = same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    assert ok, why
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_windowed_counts_finalise_after_watermark(spark, scratch_dir):
    base = 1600002000  # 2020-09-13T13:00:00Z, on an hour boundary
    rows = [
        ("a", base), ("b", base + 100), ("c", base + 3600 * 10),  # first file: two rows in hour 0, one in hour 10
        ("d", base + 50), ("e", base + 3600 * 30), ("c", base + 3600 * 10),  # second: late row, hour 30, a repeat
        ("f", 4102444800),  # a date in 2100 must not carry the watermark away
    ]

    def committer(sec):
        # Made-up identity record for the test.
        return '{"committer":{"name":"n","email":"e","time_sec":%d,"date":{"seconds":%d}}}' % (sec, sec)

    schema = ["commit", "tree", "parent", "author", "committer", "subject", "message", "repo_name"]
    folder = os.path.join(scratch_dir, "source")
    os.makedirs(folder)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for i, chunk in enumerate(([rows[-1], *rows[:3]], rows[3:-1])):
        frame = pd.DataFrame([(c, "t", "[]", None, committer(s), "s", "m", "[r/x]") for c, s in chunk], columns=schema)
        table = pa.Table.from_pandas(frame, schema=pa.schema([(c, pa.string()) for c in schema]), preserve_index=False)
        pq.write_table(table, os.path.join(folder, f"part-{i}.parquet"))
        got = streams.stream_windowed_commits(spark, folder, out, ckpt, lateness="1 hour", untrusted=f"{scratch_dir}/aside").collect()
    counts = sorted((int(r.window_start.replace(tzinfo=timezone.utc).timestamp() - base) // 3600, r.commits) for r in got)
    # Hour 0 was final once the watermark passed it; the late row "d" is dropped.
    assert counts == [(0, 2), (10, 1)]
    assert [r.commit for r in spark.read.parquet(f"{scratch_dir}/aside").collect()] == ["f"]


def test_compacted_language_table_keeps_rows(spark, scratch_dir):
    folder, paths = split_export(scratch_dir, "languages")
    for p in paths:
        release(folder, p)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    before = streams.stream_languages_upsert(spark, folder, out, ckpt, max_files_per_trigger=1).collect()
    compact = os.path.join(scratch_dir, "compact")
    after = streams.compact_languages(spark, out, compact).collect()
    assert sorted(map(repr, before)) == sorted(map(repr, after))
    # A stream with a new checkpoint goes on from the compacted table.
    more = os.path.join(scratch_dir, "more")
    os.makedirs(more)
    frame = pd.DataFrame([("new/repo", "{'language': [{'name': 'C', 'bytes': 1}]}")], columns=["repo_name", "language"])
    frame.to_parquet(os.path.join(more, "part-0.parquet"))
    found = streams.stream_languages_upsert(spark, more, compact, os.path.join(scratch_dir, "new-ckpt")).collect()
    assert len(found) == len(before) + 1 and {r.repo_name for r in before} < {r.repo_name for r in found}


def test_streams_read_tables_stored_as_folders(spark, scratch_dir):
    odd = str(data_root() / "odd")
    for name in ("commits", "files", "languages"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (streams.stream_clean_commits_job, streams.stream_daily_commits_job, streams.stream_most_active_repos_job,
                streams.stream_build_tool_usage_job, streams.stream_languages_upsert_job):
        found, want = job(spark, scratch_dir), job(spark, odd)
        if job is streams.stream_languages_upsert_job:  # which of a repeated repository's rows comes last depends on the files
            found, want = found.select("repo_name"), want.select("repo_name")
        assert sorted(map(repr, found.collect())) == sorted(map(repr, want.collect())) != []


def test_a_stop_between_batches_keeps_the_ranking(spark, scratch_dir):
    folder, paths = split_export(scratch_dir, "commits", parts=2)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    release(folder, paths[0])
    streams.stream_most_active_repos(spark, folder, out, ckpt)
    release(folder, paths[1])
    want = streams.stream_most_active_repos(spark, folder, out, ckpt).collect()
    last = max(int(n.split("=")[1]) for n in os.listdir(out) if n.startswith("batch="))
    # As after a stop in the middle of the last batch: its ranking is half written and its commit record missing.
    os.rename(f"{out}/batch={last}/_SUCCESS", f"{scratch_dir}/success")
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.rename(f"{ckpt}/commits/{name}", f"{scratch_dir}/{name}")
    assert streams.stream_most_active_repos(spark, folder, out, ckpt).collect() == want


def test_the_windowed_job_follows_the_export_and_keeps_untrusted_dates(spark):
    root = str(data_root() / "sf0.001")
    commits = read_table(spark, root, "commits")
    until = streams.latest_sound_date(commits)
    dated = [r[0] for r in clean_commits(commits, roles=("committer",)).select("committer_date_seconds").collect() if r[0] is not None]
    found = streams.stream_windowed_commits_job(spark, root)
    aside = spark.read.parquet(found.inputFiles()[0].rsplit("/", 1)[0] + "-untrusted")
    assert sum(d <= until for d in dated) > 0.98 * len(dated)
    assert aside.count() == sum(not 0 <= d <= until for d in dated)
