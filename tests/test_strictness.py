"""Malformed records, numbers and ids are refused; all records here are made up."""

from __future__ import annotations

import pytest
from codecensus.functions.languages import decode_language_record
from codecensus.functions.text import integer_text_to_long
from codecensus.operators import cleaning
from codecensus.plans import jobs, pipeline
from codecensus.sources.tables import read_table
from tests.conftest import data_root

PERSON = '{"name":"n","email":"e","time_sec":1,"date":{"seconds":2}}'


def test_integer_text(spark):
    cases = {
        "12": 12, "-3": -3, "12.0": 12, "1.2E1": 12, "1.44017954E9": 1440179540, "9223372036854775807": 2**63 - 1,
        "12\n": None, "12.0000000001": None, "12.5": None, " 12": None, "1E-30": None, "9223372036854775808": None, "x": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", integer_text_to_long("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == cases


def test_language_records(spark):
    cases = {
        "{'language': [{'name': 'a, None, b', 'bytes': None}]}": ["a, None, b"],
        "{'language': [{'name': \"Cap'n None\", 'bytes': 3}, {'name': None, 'bytes': 3}]}": ["Cap'n None", None],
        "{'language': None}": [],
        "{'language': [{'name': 'C', 'bytes': 1}]} junk": None,
        "{'language': []} {'language': []}": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", decode_language_record("t").alias("r")).collect()
    assert {r.t: r.r.language_name for r in rows} == cases


@pytest.mark.parametrize("cell, reason", [
    (f'{{"author":{PERSON}}}', None), (f' {{"author" : {PERSON}}}\n', None), (f'{{"author":{PERSON}}} junk', "malformed"),
    (f'{{"author":{PERSON}}}}}', "malformed"), ('{"author":"' + PERSON.replace('"', '\\"') + '"}', "incomplete"),
])
def test_identity_records(spark, cell, reason):
    columns = ["commit", "tree", "parent", "subject", "message", "repo_name", "author", "committer"]
    raw = spark.createDataFrame([("c", "t", "[]", "s", "m", "[a/b]", cell, f'{{"committer":{PERSON}}}')], columns)
    found = {r.role: r.reason for r in cleaning.identity_quarantine(raw).collect()}
    assert found == ({"author": reason} if reason else {})
    assert cleaning.clean_commits(raw).first().author_name == (None if reason else "n")


def test_ids_with_a_line_feed_are_quarantined(spark):
    rows = spark.createDataFrame([("a" * 40, "r/x"), ("a" * 40 + "\n", "r/x")], "commit string, repo_name string")
    assert [r[0] for r in rows.select(pipeline._bad_row("commits")).collect()] == [False, True]


def test_a_path_with_a_line_break_is_one_row(spark, scratch_dir):
    with open(f"{scratch_dir}/files.csv", "w") as file:
        file.write('repo_name,ref,path,id\nr/x,main,"a\nb",1\nr/x,main,c,2\n')
    assert [r.path for r in read_table(spark, scratch_dir, "files", fmt="csv").collect()] == ["a\nb", "c"]


def test_reports_read_cleaned_tables(spark, scratch_dir):
    odd = str(data_root() / "odd")
    jobs.clean_languages(spark, odd).write.parquet(f"{scratch_dir}/languages.parquet")
    jobs.clean_commits(spark, odd).write.parquet(f"{scratch_dir}/commits.parquet")
    for job in (jobs.top_languages, jobs.most_active_repos):
        assert job(spark, scratch_dir).collect() == job(spark, odd).collect() != []


def test_a_table_without_its_columns_is_refused(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/languages.parquet")
    with pytest.raises(ValueError, match="has no column"):
        jobs.top_languages(spark, scratch_dir)
