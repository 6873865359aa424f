"""One job per report, each a function of ``(spark, root)``.

``root`` is the folder holding the raw exports (``<root>/<table>.parquet``).
Each job reads only the tables it needs, decodes nested text once and returns
the report as a lazy DataFrame.  Parameters default to the published reports'
values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codecensus.operators import (
    activity,
    cleaning,
    contents as contents_ops,
    dependencies,
    discovery,
    files as files_ops,
    guides,
    graph,
    itemsets,
    learning,
    languages,
    license_texts,
    licenses as licenses_ops,
    words,
)
from codecensus import schemas
from codecensus.sources.tables import read_table, table_path


def _cleaned(spark: SparkSession, root: str, name: str, mark: str) -> bool:
    """Whether the table under ``root`` was cleaned before, as its column ``mark`` tells."""
    return mark in spark.read.parquet(table_path(root, name)).columns


def _langs(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned languages, from the raw export or a table that is cleaned already."""
    if _cleaned(spark, root, "languages", "language_name"):
        return cleaning.language_lists(spark.read.parquet(table_path(root, "languages")))
    return cleaning.clean_languages(read_table(spark, root, "languages"))


def _commits(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned commits, from the raw export or a table that is cleaned already."""
    if _cleaned(spark, root, "commits", "date_seconds"):
        return read_table(spark, root, "commits", schema=schemas.CLEAN_COMMITS)
    return cleaning.clean_commits(read_table(spark, root, "commits"))


def _authored(spark: SparkSession, root: str) -> DataFrame:
    """Commits with only the author record decoded, for reports that ignore the committer."""
    if _cleaned(spark, root, "commits", "date_seconds"):
        return _commits(spark, root)
    return cleaning.clean_commits(read_table(spark, root, "commits"), roles=("author",))


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "files")


def _contents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contents")


def _licenses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "licenses")


# Cleaning ---------------------------------------------------------------

def clean_languages(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned language table: parallel name and byte lists per row."""
    return _langs(spark, root)


def clean_commits(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned commit table: twelve typed author and committer columns per row."""
    return cleaning.clean_commits(read_table(spark, root, "commits"), for_filtering=False)


def identity_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable author and committer records with their reason."""
    return cleaning.identity_quarantine(read_table(spark, root, "commits"))


# Languages and licenses ---------------------------------------------------

def top_languages(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The ``k`` languages with the most list entries: ``(language, count)``."""
    return languages.top_languages(_langs(spark, root), k)


def top_single_languages(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` languages most often found alone in a row's list: ``(language_name, count)``."""
    return languages.top_single_languages(_langs(spark, root), k)


def multi_language_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows with more than one language and the mean list length."""
    return languages.multi_language_stats(_langs(spark, root))


def language_combinations(spark: SparkSession, root: str, language: str = "C", k: int = 25) -> DataFrame:
    """The ``k`` most frequent whole lists of multi-language rows that include ``language``."""
    return languages.language_combinations(_langs(spark, root), language, k)


def repos_using_language(spark: SparkSession, root: str, language: str = "Python") -> DataFrame:
    """Rows whose list names ``language``: ``(sample_repo_name)``."""
    return languages.repos_using_language(_langs(spark, root), language)


def language_bytes_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every language with its total bytes and repository count."""
    return languages.language_bytes_ranking(_langs(spark, root))


def language_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Repositories per unordered pair of languages used together."""
    return languages.language_pair_counts(_langs(spark, root))


def top_language_sets(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """The ``k`` most common sets of two or more languages."""
    return languages.top_language_sets(_langs(spark, root), k)


def primary_language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Repositories per primary language (the one with the most bytes)."""
    return languages.primary_language_counts(_langs(spark, root))


def frequent_language_sets(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Language sets held by at least ``min_support`` of the repositories."""
    return itemsets.frequent_language_sets(_langs(spark, root), min_support)


def language_association_rules(
    spark: SparkSession, root: str, min_support: float = 0.01, min_confidence: float = 0.3
) -> DataFrame:
    """Rules A -> B between languages with support, confidence and lift."""
    return itemsets.language_association_rules(_langs(spark, root), min_support, min_confidence)


def top_licenses(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most common license texts: ``(license, count)``."""
    return licenses_ops.top_licenses(_licenses(spark, root), k)


def license_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Repositories per (language, license)."""
    return licenses_ops.license_by_language(_langs(spark, root), _licenses(spark, root))


def unlicensed_repos_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language, the repositories without a known license and their share."""
    return licenses_ops.unlicensed_repos_by_language(_langs(spark, root), _licenses(spark, root))


def license_file_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Recorded license against the presence of a license file."""
    return licenses_ops.license_file_agreement(_licenses(spark, root), _files(spark, root))


# File listings --------------------------------------------------------------

def main_vs_master(spark: SparkSession, root: str) -> DataFrame:
    """Repositories with files on refs/heads/main and on refs/heads/master."""
    return files_ops.main_vs_master(_files(spark, root))


def readme_coverage(spark: SparkSession, root: str) -> DataFrame:
    """File rows with and without a README.md path."""
    return files_ops.readme_coverage(_files(spark, root), "files")


def readme_coverage_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repositories with and without a README.md path."""
    return files_ops.readme_coverage(_files(spark, root), "repos")


def markdown_coverage(spark: SparkSession, root: str) -> DataFrame:
    """File rows with a Markdown-looking path other than README.md."""
    return files_ops.markdown_coverage(_files(spark, root), "files")


def markdown_coverage_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repositories with a Markdown-looking path other than README.md."""
    return files_ops.markdown_coverage(_files(spark, root), "repos")


def build_tool_repos(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (tool, repository) pairs of the build-tool markers."""
    return files_ops.build_tool_repos(_files(spark, root))


def build_tool_usage(spark: SparkSession, root: str) -> DataFrame:
    """Repositories per build-tool marker, unused markers at 0."""
    return files_ops.build_tool_usage(_files(spark, root))


def default_ref_counts(spark: SparkSession, root: str) -> DataFrame:
    """Repositories and file rows per ref."""
    return files_ops.default_ref_counts(_files(spark, root))


def file_extension_counts(spark: SparkSession, root: str) -> DataFrame:
    """File rows and repositories per extension."""
    return files_ops.file_extension_counts(_files(spark, root))


def path_depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    """File rows per directory depth."""
    return files_ops.path_depth_histogram(_files(spark, root))


def shared_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Blob ids found in two or more repositories."""
    return files_ops.shared_blobs(_files(spark, root))


def vendored_dir_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repositories committing node_modules, vendor or third_party folders."""
    return files_ops.vendored_dir_repos(_files(spark, root))


def repo_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per repository from its file listing."""
    return files_ops.repo_file_summary(_files(spark, root))


def approx_distinct_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct file names and the exact number of paths."""
    return files_ops.approx_distinct_file_names(_files(spark, root))


def branch_naming_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language, repositories with files on main and on master."""
    return files_ops.branch_naming_by_language(_langs(spark, root), _files(spark, root))


def readme_coverage_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language, repositories with and without a README.md path."""
    return files_ops.readme_coverage_by_language(_langs(spark, root), _files(spark, root))


def build_tools_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Repositories per (language, build tool)."""
    return files_ops.build_tools_by_language(_langs(spark, root), _files(spark, root))


# Contents and dependencies ----------------------------------------------------

def content_size_by_extension(spark: SparkSession, root: str) -> DataFrame:
    """Sampled bodies per extension: counts and sizes."""
    return contents_ops.content_size_by_extension(_contents(spark, root))


def approx_content_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile text body size per extension."""
    return contents_ops.approx_content_size_quantiles(_contents(spark, root))


def sampled_files_missing_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Sampled bodies whose file row is missing from the listing."""
    return contents_ops.sampled_files_missing_from_files(_contents(spark, root), _files(spark, root))


def import_files(spark: SparkSession, root: str, language: str = "Python") -> DataFrame:
    """Source files of ``language`` repositories with an import statement."""
    return dependencies.import_files(_contents(spark, root), _langs(spark, root), language)


def top_dependencies(spark: SparkSession, root: str, language: str = "Python", k: int = 5) -> DataFrame:
    """The ``k`` names most often imported first in ``language`` source files."""
    return dependencies.top_dependencies(_contents(spark, root), _langs(spark, root), language, k, "first")


def top_dependencies_all(spark: SparkSession, root: str, language: str = "Python", k: int = 5) -> DataFrame:
    """The ``k`` names imported most often in ``language`` source files."""
    return dependencies.top_dependencies(_contents(spark, root), _langs(spark, root), language, k, "all")


def top_dependencies_by_language(spark: SparkSession, root: str) -> DataFrame:
    """First-import rankings for ten common languages."""
    return dependencies.top_dependencies_by_language(_contents(spark, root), _langs(spark, root))


def dependency_repo_counts(spark: SparkSession, root: str, language: str = "Python") -> DataFrame:
    """Repositories and files importing each name in ``language`` source files."""
    return dependencies.dependency_repo_counts(_contents(spark, root), _langs(spark, root), language)


# Commits ------------------------------------------------------------------------

def recent_commits(spark: SparkSession, root: str, as_of: int = activity.DEFAULT_AS_OF) -> DataFrame:
    """Commit rows authored after ``as_of`` minus two years."""
    return activity.recent_commits(_authored(spark, root), as_of)


def most_active_repos(spark: SparkSession, root: str, as_of: int = activity.DEFAULT_AS_OF) -> DataFrame:
    """The 25 repository groups with the most recent commit rows."""
    return activity.most_active_repos(_authored(spark, root), as_of)


def most_active_repos_lifetime(spark: SparkSession, root: str, as_of: int = activity.DEFAULT_AS_OF) -> DataFrame:
    """The 25 recently active repository groups by all-time dated commit rows."""
    return activity.most_active_repos(_authored(spark, root), as_of, count="lifetime")


def most_active_repos_split(spark: SparkSession, root: str, as_of: int = activity.DEFAULT_AS_OF) -> DataFrame:
    """The 25 repositories with the most recent commit rows, crediting every listed repository."""
    return activity.most_active_repos(_authored(spark, root), as_of, split_repos=True)


def commits_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commits per UTC year of the author date."""
    return activity.commits_per_year(_authored(spark, root))


def monthly_active_repos(spark: SparkSession, root: str) -> DataFrame:
    """Active repositories and commits per UTC month."""
    return activity.monthly_active_repos(_authored(spark, root))


def top_authors(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """The ``k`` authors (normalized e-mail) with the most commits."""
    return activity.top_authors(_authored(spark, root), k)


def author_committer_split(spark: SparkSession, root: str) -> DataFrame:
    """Commits whose author and committer are the same, differ, or are unknown."""
    return activity.author_committer_split(_commits(spark, root))


def commit_timezone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commits per author time-zone offset."""
    return activity.commit_timezone_counts(_authored(spark, root))


def commit_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commits per weekday and hour of the author's local time."""
    return activity.commit_hour_weekday(_authored(spark, root))


def repo_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: commits, authors, first and last author dates."""
    return activity.repo_activity_summary(_authored(spark, root))


def dormant_repos(spark: SparkSession, root: str, as_of: int = activity.DEFAULT_AS_OF) -> DataFrame:
    """Repositories whose last authored commit is two years or more before ``as_of``."""
    return activity.dormant_repos(_authored(spark, root), as_of)


def language_activity(spark: SparkSession, root: str, as_of: int = activity.DEFAULT_AS_OF) -> DataFrame:
    """Per language, recent commits and repositories."""
    return activity.language_activity(_authored(spark, root), _langs(spark, root), as_of)


def new_authors_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Authors per UTC year of their first commit."""
    return activity.new_authors_per_year(_authored(spark, root))


def commit_message_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commits per message convention (merge, conventional type, other)."""
    return activity.commit_message_prefixes(read_table(spark, root, "commits"))


def commit_date_anomalies(spark: SparkSession, root: str, as_of: int = activity.DEFAULT_AS_OF) -> DataFrame:
    """Commits with untrustworthy dates and the reason."""
    return activity.commit_date_anomalies(_commits(spark, root), as_of)


def approx_distinct_authors_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per repository."""
    return activity.approx_distinct_authors_per_repo(_authored(spark, root))


# Commit graph -------------------------------------------------------------------

def commit_repos(spark: SparkSession, root: str) -> DataFrame:
    """One row per commit id with its repositories and row count."""
    return graph.commit_repos(read_table(spark, root, "commits"))


def shared_commit_repos(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of repositories sharing commits."""
    return graph.shared_commit_repos(read_table(spark, root, "commits"))


def fork_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Repository families connected through shared commits."""
    return graph.fork_clusters(read_table(spark, root, "commits"))


def commit_generation(spark: SparkSession, root: str) -> DataFrame:
    """Longest parent chain below each commit."""
    return graph.commit_generation(read_table(spark, root, "commits"))


def author_repo_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of authors and repositories."""
    return graph.author_repo_rank(_authored(spark, root))


# Learned models -------------------------------------------------------------------

def predict_repo_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted primary language of each labelled repository from its file listing."""
    return learning.predict_repo_language(_langs(spark, root), _files(spark, root))


def commit_message_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topics of commit messages with their leading words."""
    return learning.commit_message_topics(read_table(spark, root, "commits"), _langs(spark, root))


def top_licenses_normalized(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most common licenses ignoring case and surrounding white space."""
    return licenses_ops.top_licenses_normalized(_licenses(spark, root), k)


# Further reports ------------------------------------------------------------------

def language_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Repositories per language and year of their first commit."""
    return activity.language_trend_by_year(_authored(spark, root), _langs(spark, root))


def commit_parent_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commits by number of parents (root, single, merge, octopus)."""
    return activity.commit_parent_counts(read_table(spark, root, "commits"))


def file_mode_counts(spark: SparkSession, root: str) -> DataFrame:
    """File rows and repositories per git mode."""
    return files_ops.file_mode_counts(_files(spark, root))


def build_tool_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Repositories per build tool and year of their first commit."""
    return activity.build_tool_trend_by_year(_authored(spark, root), _files(spark, root))


def license_change_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Repositories whose license files hold other licenses than the recorded one."""
    return license_texts.license_change_candidates(
        _licenses(spark, root), read_table(spark, root, "license_files"), read_table(spark, root, "license_texts")
    )


def source_files_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Source files of every known language, and how far they agree with the declared languages."""
    return guides.source_files_by_language(_files(spark, root), _langs(spark, root))


def repo_bus_factor(spark: SparkSession, root: str) -> DataFrame:
    """The fewest authors who made half of each repository's commits."""
    return activity.repo_bus_factor(_authored(spark, root))


def author_retention(spark: SparkSession, root: str, as_of: int = activity.DEFAULT_AS_OF) -> DataFrame:
    """The share of each year's new authors who still commit in later years."""
    return activity.author_retention(_authored(spark, root), as_of)


def indentation_by_extension(spark: SparkSession, root: str) -> DataFrame:
    """Sampled files indented with tabs and with spaces, per extension."""
    return contents_ops.indentation_by_extension(_contents(spark, root))


def language_guide(spark: SparkSession, root: str, as_of: int = activity.DEFAULT_AS_OF) -> DataFrame:
    """Habits, tools and companions of the repositories of each language."""
    return guides.language_guide(
        _langs(spark, root), _licenses(spark, root), _files(spark, root), _contents(spark, root), _authored(spark, root), as_of
    )


def projects_to_study(spark: SparkSession, root: str, as_of: int = activity.DEFAULT_AS_OF) -> DataFrame:
    """Ten documented and active projects with many authors for each primary language."""
    return discovery.projects_to_study(_langs(spark, root), _licenses(spark, root), _files(spark, root), _authored(spark, root), as_of)


def related_repositories(spark: SparkSession, root: str) -> DataFrame:
    """For each repository, the five others whose authors overlap most with its own."""
    return discovery.related_repositories(_authored(spark, root))


def distinctive_words_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set the sampled files of each language apart."""
    return words.distinctive_words_by_language(_contents(spark, root))
