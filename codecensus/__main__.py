"""Command line: run one report, or all published reports, with spark-submit.

    spark-submit --py-files codecensus.zip codecensus/__main__.py top_languages --root R --out O
    spark-submit --py-files codecensus.zip codecensus/__main__.py run_all_reports --root R --out O
    python -m codecensus main_vs_master --root R --out O

A single report is written as CSV with a header to ``<out>/<name>``; with
``--show`` it is printed instead.  ``--language`` sets the language of the
reports that take one.  With ``--format csv`` the exports are read as
``<root>/<table>.csv`` and converted to Parquet under ``<out>/exports`` once.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from codecensus.plans import jobs, pipeline
from codecensus.sources.results import write_result, write_table
from codecensus.sources.tables import read_table, table_path

# Result names of the published reports, where they differ from the job name.
RESULT_NAMES = {
    "top_languages": "top_15_languages",
    "top_single_languages": "top_5_single_languages",
    "multi_language_stats": "mul_lang_stats",
    "top_licenses": "top_5_licenses",
    "readme_coverage": "repos_readme",
    "markdown_coverage": "repos_with_markdown",
    "build_tool_usage": "top_build_tools_used",
}


def available() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def result_name(report: str, language: str | None) -> str:
    if report == "language_combinations":
        return f"mul_lang_combinations_{language or 'C'}"
    if report == "top_dependencies":
        return f"top_5_dependencies_{language or 'Python'}"
    return RESULT_NAMES.get(report, report)


def convert_exports(spark: SparkSession, csv_root: str, parquet_root: str) -> str:
    """Convert the CSV exports under ``csv_root`` to ``<parquet_root>/<table>.parquet`` once."""
    for table in pipeline.TABLES:
        target = table_path(parquet_root, table)
        if not pipeline.is_complete(spark, target):
            write_table(read_table(spark, csv_root, table, "csv"), target, inputs=(table_path(csv_root, table, "csv"),))
    return parquet_root


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="codecensus", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=available() + ["run_all_reports"])
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet (or .csv) exports")
    parser.add_argument("--out", help="folder for results")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the exports")
    parser.add_argument("--language", help="language for reports that take one")
    parser.add_argument("--show", action="store_true", help="print the result instead of writing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"codecensus {args.report}").getOrCreate()
    if args.report == "run_all_reports":
        if not args.out:
            parser.error("run_all_reports needs --out")
        kwargs = {"language": args.language} if args.language else {}
        pipeline.run_all_reports(spark, args.root, args.out, fmt=args.format, **kwargs).show(truncate=False)
        return
    root = args.root
    if args.format == "csv":
        if not args.out:
            parser.error("reading CSV exports needs --out, where they are converted to Parquet once")
        root = convert_exports(spark, args.root, f"{args.out.rstrip('/')}/exports")
    job = getattr(jobs, args.report)
    kwargs = {}
    if args.language and "language" in inspect.signature(job).parameters:
        kwargs["language"] = args.language
    df = job(spark, root, **kwargs)
    if args.show or not args.out:
        df.show(50, truncate=False)
    else:
        # A ranking keeps its order over part files, and whole tables don't pass through one task.
        write_result(df, args.out, result_name(args.report, args.language), single_file=False)


if __name__ == "__main__":
    main()
