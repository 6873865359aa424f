"""Reading the raw exports with declared schemas, bound by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from codecensus import schemas
from codecensus.sources.csv_records import read_csv

def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.<fmt>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them; absent columns read as NULL."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[source].dataType == field.dataType:
            cols.append(F.col(f"`{source}`").alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _require(df: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Refuse a table that lacks a column its rows are identified or decoded by."""
    needed = {*schemas.REQUIRED.get(name, ()), *schemas.DECODED.get(name, ())} & set(schema.fieldNames())
    missing = sorted(needed - {c.lower() for c in df.columns})
    if missing:
        raise ValueError(f"table {name} has no column {', '.join(missing)}")
    return df


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    path: str | None = None,
) -> DataFrame:
    """Read export ``name`` from ``root`` with its declared schema.

    Parquet columns are resolved by name by the reader itself.  CSV is read as
    text with its header, then bound to the schema by name and cast, so a
    reordered or wider export still reads correctly; quoted fields may hold
    doubled quotes, commas and line breaks.
    """
    schema = schema or schemas.RAW[name]
    path = path or table_path(root, name, fmt)
    if fmt == "parquet":
        return bind_by_name(_require(spark.read.parquet(path), name, schema), schema)
    if fmt == "csv":
        return bind_by_name(_require(read_csv(spark, path), name, schema), schema)
    return bind_by_name(spark.read.format(fmt).load(path), schema)
