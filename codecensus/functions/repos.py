"""Repository-name lists as stored in the commit export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from codecensus.functions.text import col_of


def repo_list(c: Column | str = "repo_name") -> Column:
    """Decode ``[a/x,b/y]`` into the distinct names it lists, in stored order.

    Brackets are removed, the text is split at commas, items are trimmed of
    white space and empty items dropped.  The items are unquoted, so JSON
    decoding does not apply.
    """
    text = F.btrim(col_of(c), F.lit("[]"))
    parts = F.transform(F.split(text, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(parts, lambda x: x != ""))


def parent_list(c: Column | str = "parent") -> Column:
    """Decode the parent-id text ``[id1,id2]`` the same way as repository lists."""
    return repo_list(c)
