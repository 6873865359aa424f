"""Reports over file listings: branches, documentation, build tools and layout.

The file listing is the largest table (billions of rows, one repository
holding a large share).  Every report here is one scan followed by
aggregates that Spark computes partially in each task before the shuffle,
so a hot repository sends one row per task, never all of its rows.
Distinct repository counts are written as two aggregation steps
(per repository, then overall) so a NULL repository name still counts as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codecensus.functions.paths import depth, directories, extension, file_name
from codecensus.operators.languages import repo_languages

MAIN_REF = "refs/heads/main"
MASTER_REF = "refs/heads/master"

# Build-tool markers, each a case-sensitive substring of a path; the list
# names webpack.config.js twice and is de-duplicated, giving fourteen tools.
BUILD_MARKERS = (
    "Makefile", "CMakeLists.txt", "pom.xml", "build.gradle", "Dockerfile", "Jenkinsfile",
    ".travis.yml", "webpack.config.js", "package.json", "yarn.lock", "requirements.txt",
    "build.xml", "XcodeProj", "build.sh", "webpack.config.js",
)

# Folders that hold vendored third-party code.
VENDOR_FOLDERS = ("node_modules", "vendor", "third_party")

README = "README.md"


def _unique(values: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(values))


def _value_table(spark: SparkSession, name: str, values: tuple[str, ...]) -> DataFrame:
    """A small table of parameter values; its size is the length of ``values``."""
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def readme_flag(path: str = "path") -> Column:
    """True when the path contains README.md (case-sensitive); NULL paths are False."""
    return F.coalesce(F.col(path).contains(README), F.lit(False))


def markdown_flag(path: str = "path") -> Column:
    """True when the path contains .md but not README.md; NULL paths are False."""
    p = F.col(path)
    return F.coalesce(p.contains(".md") & ~p.contains(README), F.lit(False))


def main_vs_master(files: DataFrame) -> DataFrame:
    """Repositories with a file on refs/heads/main and on refs/heads/master: ``(main, master)``."""
    refs = files.where(F.col("ref").isin(MAIN_REF, MASTER_REF))
    per_repo = refs.groupBy("repo_name").agg(
        F.bool_or(F.col("ref") == MAIN_REF).alias("on_main"),
        F.bool_or(F.col("ref") == MASTER_REF).alias("on_master"),
    )
    return per_repo.agg(F.count_if("on_main").alias("main"), F.count_if("on_master").alias("master"))


def readme_coverage(files: DataFrame, unit: str = "files") -> DataFrame:
    """Rows (``unit='files'``) or repositories (``'repos'``) with and without a README.md path."""
    flag = readme_flag()
    if unit == "repos":
        per_repo = files.groupBy("repo_name").agg(F.bool_or(flag).alias("f"))
        return per_repo.agg(
            F.count_if("f").alias("repos_with_readme"), F.count_if(~F.col("f")).alias("repos_without_readme")
        )
    if unit != "files":
        raise ValueError("unit must be 'files' or 'repos'")
    return files.agg(F.count_if(flag).alias("repos_with_readme"), F.count_if(~flag).alias("repos_without_readme"))


def markdown_coverage(files: DataFrame, unit: str = "files") -> DataFrame:
    """Rows or repositories with a Markdown-looking path other than README.md."""
    name = "repos_contains_markdown_different_from_readme"
    flag = markdown_flag()
    if unit == "repos":
        per_repo = files.where(flag).select("repo_name").distinct()
        return per_repo.agg(F.count(F.lit(1)).alias(name))
    if unit != "files":
        raise ValueError("unit must be 'files' or 'repos'")
    return files.agg(F.count_if(flag).alias(name))


def marker_matches(path: str = "path", markers: tuple[str, ...] = BUILD_MARKERS) -> Column:
    """Array of the markers contained in the path; empty for NULL paths."""
    arr = F.array(*[F.lit(m) for m in _unique(markers)])
    return F.coalesce(F.filter(arr, lambda m: F.col(path).contains(m)), F.array().cast("array<string>"))


def build_tool_repos(files: DataFrame, markers: tuple[str, ...] = BUILD_MARKERS) -> DataFrame:
    """Distinct ``(tool, repo_name)`` pairs: repositories with a path containing each marker.

    One scan tests every marker; the distinct runs as a partial aggregate.
    """
    return (
        files.select("repo_name", F.explode(marker_matches("path", markers)).alias("tool"))
        .select("tool", "repo_name")
        .distinct()
    )


def build_tool_usage(files: DataFrame, markers: tuple[str, ...] = BUILD_MARKERS) -> DataFrame:
    """Repositories per build-tool marker, every marker listed (0 when unused)."""
    spark = files.sparkSession
    counts = build_tool_repos(files, markers).groupBy("tool").agg(F.count(F.lit(1)).alias("n"))
    tools = _value_table(spark, "tool", _unique(markers))
    out = F.broadcast(tools).join(counts, "tool", "left").select(
        "tool", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count_repos")
    )
    return out.orderBy(F.col("count_repos").desc(), F.col("tool").asc())


def default_ref_counts(files: DataFrame) -> DataFrame:
    """Per ref text: repositories with a row on it and rows on it."""
    per_repo = files.groupBy("ref", "repo_name").agg(F.count(F.lit(1)).alias("n"))
    return per_repo.groupBy("ref").agg(
        F.count(F.lit(1)).alias("repos"), F.sum("n").cast("bigint").alias("files")
    )


def file_extension_counts(files: DataFrame) -> DataFrame:
    """Per lower-cased extension (NULL for none): rows and repositories."""
    rows = files.where(F.col("path").isNotNull()).select("repo_name", extension("path").alias("extension"))
    per_repo = rows.groupBy("extension", "repo_name").agg(F.count(F.lit(1)).alias("n"))
    return per_repo.groupBy("extension").agg(
        F.sum("n").cast("bigint").alias("files"), F.count(F.lit(1)).alias("repos")
    )


def path_depth_histogram(files: DataFrame) -> DataFrame:
    """Rows per directory depth (number of ``/`` in the path)."""
    rows = files.where(F.col("path").isNotNull()).select(depth("path").alias("depth"))
    return rows.groupBy("depth").agg(F.count(F.lit(1)).alias("files"))


def shared_blobs(files: DataFrame) -> DataFrame:
    """Blob ids found in two or more repositories, with repository and row counts.

    The first aggregate is keyed by (id, repository), which spreads even a
    blob shared by millions of repositories; the second is partial.
    """
    per_repo = files.groupBy("id", "repo_name").agg(F.count(F.lit(1)).alias("n"))
    per_blob = per_repo.groupBy("id").agg(
        F.count(F.lit(1)).alias("repos"), F.sum("n").cast("bigint").alias("files")
    )
    return per_blob.where(F.col("repos") >= 2)


def vendored_dir_repos(files: DataFrame, folders: tuple[str, ...] = VENDOR_FOLDERS) -> DataFrame:
    """Repositories with a directory named exactly like each vendor folder (0 when none)."""
    spark = files.sparkSession
    folders = _unique(folders)
    maybe = F.lit(False)
    for f in folders:
        maybe = maybe | F.col("path").contains(f)
    arr = F.array(*[F.lit(f) for f in folders])
    rows = files.where(maybe).select(
        "repo_name", F.explode(F.filter(arr, lambda f: F.array_contains(directories("path"), f))).alias("folder")
    )
    counts = rows.distinct().groupBy("folder").agg(F.count(F.lit(1)).alias("n"))
    table = _value_table(spark, "folder", folders)
    return F.broadcast(table).join(counts, "folder", "left").select(
        "folder", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("repos")
    )


def flagged_tools(tools: list[str]) -> Column:
    """The sorted markers whose flag, ``t0`` for the first, is set."""
    found = F.array(*[F.when(F.col(f"t{i}"), F.lit(t)) for i, t in enumerate(tools)])
    return F.array_sort(F.filter(found, lambda x: x.isNotNull()))


def repo_file_summary(files: DataFrame, markers: tuple[str, ...] = BUILD_MARKERS) -> DataFrame:
    """One profile row per repository: distinct (ref, path) files, refs, README, build tools.

    Three aggregation steps, each partial: distinct (repository, ref, path),
    then per (repository, ref), then per repository.  Marker presence is kept
    as one boolean per marker, so no list of paths is ever collected.
    """
    tools = _unique(markers)
    triples = files.select("repo_name", "ref", "path").distinct()
    flags = [F.coalesce(F.col("path").contains(t), F.lit(False)).alias(f"t{i}") for i, t in enumerate(tools)]
    per_ref = triples.select("repo_name", "ref", "path", readme_flag().alias("readme"), *flags).groupBy(
        "repo_name", "ref"
    ).agg(
        F.count("path").alias("n"),
        F.bool_or("readme").alias("readme"),
        *[F.bool_or(f"t{i}").alias(f"t{i}") for i in range(len(tools))],
    )
    per_repo = per_ref.groupBy("repo_name").agg(
        F.sum("n").cast("bigint").alias("files"),
        F.count(F.lit(1)).alias("refs"),
        F.bool_or("readme").alias("has_readme"),
        *[F.bool_or(f"t{i}").alias(f"t{i}") for i in range(len(tools))],
    )
    return per_repo.select("repo_name", "files", "refs", "has_readme", flagged_tools(tools).alias("build_tools"))


def approx_distinct_file_names(files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct file names (HyperLogLog++, one pass) and exact non-NULL path rows."""
    return files.agg(
        F.approx_count_distinct(file_name("path"), rsd).alias("file_names"),
        F.count("path").alias("files"),
    )


def _repo_flags(files: DataFrame, **flags: Column) -> DataFrame:
    return files.groupBy("repo_name").agg(*[F.bool_or(c).alias(n) for n, c in flags.items()])


def branch_naming_by_language(langs: DataFrame, files: DataFrame) -> DataFrame:
    """Per language: repositories with files, and those on main and on master."""
    per_repo = _repo_flags(
        files, on_main=F.col("ref") == MAIN_REF, on_master=F.col("ref") == MASTER_REF
    )
    joined = repo_languages(langs).join(per_repo, "repo_name")
    return joined.groupBy("language").agg(
        F.count(F.lit(1)).alias("repos"),
        F.count_if("on_main").alias("main"),
        F.count_if("on_master").alias("master"),
    )


def readme_coverage_by_language(langs: DataFrame, files: DataFrame) -> DataFrame:
    """Per language: repositories with files that have a README.md path, and the others."""
    per_repo = _repo_flags(files, readme=readme_flag())
    joined = repo_languages(langs).join(per_repo, "repo_name")
    return joined.groupBy("language").agg(
        F.count_if("readme").alias("repos_with_readme"),
        F.count_if(~F.col("readme")).alias("repos_without_readme"),
    )


def build_tools_by_language(langs: DataFrame, files: DataFrame, markers: tuple[str, ...] = BUILD_MARKERS) -> DataFrame:
    """Repositories per (language, build tool)."""
    joined = build_tool_repos(files, markers).join(repo_languages(langs), "repo_name")
    return joined.groupBy("language", "tool").agg(F.count(F.lit(1)).alias("repos"))


# Git file modes and what they mean.
FILE_MODES = ((33188, "file"), (33261, "executable"), (40960, "symlink"), (57344, "submodule"))


def file_mode_counts(files: DataFrame) -> DataFrame:
    """Rows and repositories per git file mode, with the mode's kind (``other`` when unknown)."""
    kind = F.lit("other")
    for mode, name in reversed(FILE_MODES):
        kind = F.when(F.col("mode") == mode, F.lit(name)).otherwise(kind)
    per_repo = files.groupBy("mode", "repo_name").agg(F.count(F.lit(1)).alias("n"))
    return per_repo.groupBy("mode").agg(
        F.sum("n").cast("bigint").alias("files"), F.count(F.lit(1)).alias("repos")
    ).select("mode", kind.alias("kind"), "files", "repos")


def repo_file_flags(files: DataFrame, markers: tuple[str, ...] = BUILD_MARKERS) -> DataFrame:
    """One row per repository with what the four file reports need, from one scan.

    ``(repo_name, rows, readme_rows, markdown_rows, on_main, on_master, t0..tN)``
    where ``t<i>`` tells whether a path contains the i-th distinct marker.
    Every aggregate is partial per task, so the largest repository costs one
    row per task.  The profile is small (one row per repository) and can be
    checkpointed and reused.
    """
    tools = _unique(markers)
    return files.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(readme_flag()).alias("readme_rows"),
        F.count_if(markdown_flag()).alias("markdown_rows"),
        F.bool_or(F.col("ref") == MAIN_REF).alias("on_main"),
        F.bool_or(F.col("ref") == MASTER_REF).alias("on_master"),
        *[F.bool_or(F.coalesce(F.col("path").contains(t), F.lit(False))).alias(f"t{i}") for i, t in enumerate(tools)],
    )


def reports_from_flags(flags: DataFrame, markers: tuple[str, ...] = BUILD_MARKERS) -> dict[str, DataFrame]:
    """``main_vs_master``, ``readme_coverage``, ``markdown_coverage`` and ``build_tool_usage`` from a profile."""
    tools = _unique(markers)
    zero = F.lit(0).cast("bigint")
    main = flags.agg(
        F.count_if(F.coalesce("on_main", F.lit(False))).alias("main"),
        F.count_if(F.coalesce("on_master", F.lit(False))).alias("master"),
    )
    readme = flags.agg(
        F.coalesce(F.sum("readme_rows"), zero).cast("bigint").alias("repos_with_readme"),
        F.coalesce(F.sum(F.col("rows") - F.col("readme_rows")), zero).cast("bigint").alias("repos_without_readme"),
    )
    markdown = flags.agg(
        F.coalesce(F.sum("markdown_rows"), zero).cast("bigint").alias("repos_contains_markdown_different_from_readme")
    )
    per_tool = flags.agg(*[F.count_if(f"t{i}").alias(f"t{i}") for i in range(len(tools))])
    stacked = per_tool.select(
        F.explode(F.array(*[F.struct(F.lit(t).alias("tool"), F.col(f"t{i}").alias("n")) for i, t in enumerate(tools)])).alias("x")
    ).select(F.col("x.tool").alias("tool"), F.col("x.n").cast("bigint").alias("count_repos"))
    return {
        "main_vs_master": main,
        "readme_coverage": readme,
        "markdown_coverage": markdown,
        "build_tool_usage": stacked.orderBy(F.col("count_repos").desc(), F.col("tool").asc()),
    }
