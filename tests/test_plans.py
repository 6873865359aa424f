"""Physical plans: built-in expressions only, single scans, bounded top-k."""

from __future__ import annotations

import pytest

from codecensus.plans import jobs
from tests.conftest import data_root

REPORTS = [
    "top_languages", "top_single_languages", "multi_language_stats", "language_combinations", "repos_using_language",
    "language_bytes_ranking", "language_pair_counts", "top_language_sets", "primary_language_counts", "top_licenses",
    "license_by_language", "unlicensed_repos_by_language", "license_file_agreement", "main_vs_master", "readme_coverage",
    "readme_coverage_repos", "markdown_coverage", "markdown_coverage_repos", "build_tool_repos", "build_tool_usage",
    "default_ref_counts", "file_extension_counts", "path_depth_histogram", "shared_blobs", "vendored_dir_repos",
    "repo_file_summary", "approx_distinct_file_names", "branch_naming_by_language", "readme_coverage_by_language",
    "build_tools_by_language", "content_size_by_extension", "approx_content_size_quantiles",
    "sampled_files_missing_from_files", "import_files", "top_dependencies", "top_dependencies_all",
    "top_dependencies_by_language", "dependency_repo_counts", "clean_commits", "clean_languages", "recent_commits",
    "most_active_repos", "most_active_repos_lifetime", "most_active_repos_split", "commits_per_year",
    "monthly_active_repos", "top_authors", "author_committer_split", "commit_timezone_counts", "commit_hour_weekday",
    "repo_activity_summary", "dormant_repos", "language_activity", "new_authors_per_year", "commit_message_prefixes",
    "commit_date_anomalies", "approx_distinct_authors_per_repo", "shared_commit_repos", "language_trend_by_year",
    "commit_parent_counts", "file_mode_counts", "top_licenses_normalized", "build_tool_trend_by_year",
]

TOP_K = ["top_languages", "top_single_languages", "language_combinations", "top_licenses", "most_active_repos",
         "most_active_repos_lifetime", "most_active_repos_split", "top_dependencies", "top_dependencies_all",
         "top_authors", "top_language_sets", "top_licenses_normalized"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_root() / "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name", TOP_K)
def test_top_k_is_bounded(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_root() / "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_build_tools_scan_files_once(spark):
    plan = plan_text(jobs.build_tool_usage(spark, str(data_root() / "sf0.001")))
    assert plan.count("FileScan parquet") == 1


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(jobs.main_vs_master(spark, str(data_root() / "sf0.001")))
    assert "ReadSchema: struct<repo_name:string,ref:string>" in plan
    assert "PushedFilters: [In(ref" in plan
    plan = plan_text(jobs.top_authors(spark, str(data_root() / "sf0.001")))
    assert "committer" not in plan.split("FileScan")[1].split("]")[0]
