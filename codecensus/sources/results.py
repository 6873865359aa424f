"""Writing cleaned tables and named results."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from codecensus.functions.languages import (
    parse_bytes_list,
    parse_language_list,
    render_python_int_list,
    render_python_list,
)
from codecensus.session import file_names, same_path
from codecensus.sources.csv_records import CSV_OPTIONS, read_csv
from codecensus.sources.tables import bind_by_name


def render_for_csv(df: DataFrame) -> DataFrame:
    """Turn array columns into Python list notation so the CSV writer accepts them."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, ArrayType):
            if isinstance(field.dataType.elementType, LongType):
                c = render_python_int_list(c)
            else:
                c = render_python_list(c.cast("array<string>"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _replaceable(spark: SparkSession, path: str) -> str:
    """``path``, unless it holds anything but the files of an earlier write, which must not be lost."""
    names = file_names(spark, path)
    if names is None or any(not re.match(r"part-|_SUCCESS$|_temporary$|\.|[^=]+=", n) for n in names):
        raise ValueError(f"refusing to replace {path}, which holds other files than a stored table")
    return path


def write_result(df: DataFrame, root: str, name: str, single_file: bool = True) -> str:
    """Write a report result as CSV with a header to ``<root>/<name>``, replacing it.

    Results are small rankings; ``single_file`` keeps the row order in one
    part file.  Spark writes to a staging folder and commits at the end, so
    a stopped job never leaves a result half-written (no ``_SUCCESS``).
    """
    path = _replaceable(df.sparkSession, f"{root.rstrip('/')}/{name}")
    out = render_for_csv(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_result(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read a stored result or cleaned table back; lists in CSV files are decoded once.

    Columns are bound by name; a column of ``schema`` that is absent raises an error.
    """
    raw = read_csv(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)
    missing = sorted(set(schema.fieldNames()) - set(raw.columns))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    if fmt != "csv":
        return bind_by_name(raw, schema)
    text_schema = StructType(
        [
            StructField(f.name, StringType() if isinstance(f.dataType, ArrayType) else f.dataType, True)
            for f in schema.fields
        ]
    )
    bound = bind_by_name(raw, text_schema)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, ArrayType):
            c = parse_bytes_list(c) if isinstance(field.dataType.elementType, LongType) else parse_language_list(c)
        cols.append(c.alias(field.name))
    return bound.select(*cols)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    inputs: tuple[str, ...] = (),
    partition_by: tuple[str, ...] = (),
) -> str:
    """Write a whole table to ``path``, refusing to overwrite any of ``inputs``.

    The write is distributed (one file per partition) and replaces an earlier
    output at the same path, so a job can be rerun.  A path that holds other
    files is refused.
    """
    spark = df.sparkSession
    for source in inputs:
        if same_path(spark, source, path):
            raise ValueError(f"refusing to overwrite input {source}")
    _replaceable(spark, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        render_for_csv(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
    return path
