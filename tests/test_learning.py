"""Learned models: held-out accuracy of the language predictor and topic output shape."""

from __future__ import annotations

from pyspark.sql import functions as F
from codecensus.plans import jobs
from tests.conftest import data_root


def test_language_prediction_beats_majority(spark):
    root = str(data_root() / "sf0.01")
    df = jobs.predict_repo_language(spark, root).cache()
    held = df.where("held_out")
    n = held.count()
    accuracy = held.where(F.col("language") == F.col("predicted")).count() / n
    majority = held.groupBy("language").count().agg(F.max("count")).first()[0] / n
    assert n > 0 and accuracy >= 0.6 and accuracy >= majority + 0.15
    train_labels = {r[0] for r in df.where(~F.col("held_out")).select("language").distinct().collect()}
    assert {r[0] for r in df.select("predicted").distinct().collect()} <= train_labels
    assert df.count() == df.select("repo_name").distinct().count()


def test_topics_cover_all_commits(spark):
    root = str(data_root() / "sf0.001")
    rows = jobs.commit_message_topics(spark, root).collect()
    assert sorted(r.topic for r in rows) == list(range(-1, 8))
    assert all(len(r.terms) == (8 if r.topic >= 0 else 0) for r in rows)
    total = sum(r.commits for r in rows)
    commits = spark.read.parquet(f"{root}/commits.parquet").where("message is not null").select("commit").distinct().count()
    assert total == commits
