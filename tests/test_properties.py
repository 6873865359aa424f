"""Properties that hold for any input: binding by name, list lengths, totals."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from codecensus.operators import files as f
from codecensus.plans import jobs
from codecensus.sources.tables import read_table
from tests.conftest import data_root


def test_csv_binds_columns_by_header_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "licenses.csv")
    os.makedirs(path)
    # Made-up rows with reordered columns, an extra column and a quoted comma.
    with open(os.path.join(path, "part-0.csv"), "w") as out:
        out.write('extra,license,repo_name\n1,"mit, or not",a/x\n2,,b/y\n')
    rows = sorted(tuple(r) for r in read_table(spark, scratch_dir, "licenses", "csv").collect())
    assert rows == [("a/x", "mit, or not"), ("b/y", None)]


def test_cleaned_lists_have_equal_length(spark):
    for folder in ("odd", "sf0.01"):
        df = jobs.clean_languages(spark, str(data_root() / folder))
        bad = df.where(
            F.coalesce(F.size("language_name"), F.lit(-1)) != F.coalesce(F.size("language_bytes"), F.lit(-1))
        ).count()
        assert bad == 0
        assert df.count() == read_table(spark, str(data_root() / folder), "languages").count()


def test_readme_totals_add_up(spark):
    for folder in ("odd", "sf0.01"):
        files = read_table(spark, str(data_root() / folder), "files")
        with_rows, without_rows = f.readme_coverage(files, "files").first()
        assert with_rows + without_rows == files.count()
        with_repos, without_repos = f.readme_coverage(files, "repos").first()
        assert with_repos + without_repos == files.select("repo_name").distinct().count()
