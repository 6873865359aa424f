"""Results do not depend on ANSI mode or the session time zone."""

from __future__ import annotations

import pytest

from codecensus.plans import jobs
from tests.conftest import data_root

REPORTS = ["commits_per_year", "monthly_active_repos", "commit_hour_weekday", "new_authors_per_year",
           "multi_language_stats", "top_language_sets", "language_pair_counts", "clean_commits", "clean_languages"]


def rows(spark, name):
    return sorted(map(repr, getattr(jobs, name)(spark, str(data_root() / "odd")).collect()))


@pytest.mark.parametrize("key,values", [
    ("spark.sql.ansi.enabled", ("true", "false")),
    ("spark.sql.session.timeZone", ("UTC", "America/Los_Angeles")),
])
def test_results_ignore_setting(spark, key, values):
    before = spark.conf.get(key)
    try:
        results = []
        for value in values:
            spark.conf.set(key, value)
            results.append({name: rows(spark, name) for name in REPORTS})
        assert results[0] == results[1]
    finally:
        spark.conf.set(key, before)
