"""Parts of ``/``-separated file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from codecensus.functions.text import col_of


def file_name(c: Column | str = "path") -> Column:
    """Last ``/``-separated segment of a path; NULL for a NULL path."""
    return F.substring_index(col_of(c), "/", -1)


def extension(c: Column | str = "path") -> Column:
    """Lower-cased text after the last dot of the file name.

    NULL when the name has no dot other than a leading one (``Makefile``,
    ``.gitignore``) and for NULL paths.
    """
    name = file_name(c)
    after_first = F.substring(name, 2, 1 << 30)
    return F.when(F.instr(after_first, ".") > 0, F.lower(F.substring_index(name, ".", -1)))


def depth(c: Column | str = "path") -> Column:
    """Number of ``/`` characters in a path: 0 for a file at the root."""
    p = col_of(c)
    return (F.length(p) - F.length(F.regexp_replace(p, "/", ""))).cast("int")


def directories(c: Column | str = "path") -> Column:
    """All segments of a path but the last."""
    parts = F.split(col_of(c), "/")
    return F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
