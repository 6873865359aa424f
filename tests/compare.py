"""Comparison of DataFrame results with rows from DuckDB or plain Python."""

from __future__ import annotations

import math
from decimal import Decimal


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item(), digits)
    return v


def rows_of(records, digits: int = 9) -> list[tuple]:
    return [tuple(norm(x, digits) for x in r) for r in records]


def sort_key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def same_rows(got, want, ordered: bool = False, digits: int = 9) -> tuple[bool, str]:
    g, w = rows_of(got, digits), rows_of(want, digits)
    if not ordered:
        g, w = sorted(g, key=sort_key), sorted(w, key=sort_key)
    if g == w:
        return True, ""
    extra = [r for r in g if r not in w][:5]
    missing = [r for r in w if r not in g][:5]
    return False, f"{len(g)} vs {len(w)} rows; unexpected {extra}; missing {missing}"
