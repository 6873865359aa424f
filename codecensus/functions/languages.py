"""Decoders and encoders for language lists.

The raw export stores each repository's languages as record text, either a
Python literal (``{'language': [{'name': 'C', 'bytes': 12}]}``) or JSON
(``{"language":[{"name":"C","bytes":"12"}]}``).  The cleaned CSV form stores
plain lists in Python notation (``['C', "Cap'n Proto"]``).  Both are decoded
with Spark's JSON reader, which accepts single quotes; the Python ``None``
literal is rewritten to ``null`` first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from codecensus.functions.text import col_of, integer_text_to_long

_RECORD_SCHEMA = (
    "struct<language: array<struct<name: string, bytes: string>>, _corrupt_record: string>"
)
# Python's None outside quoted text: each match goes on from the last one's end
# and steps over whole quoted strings.
_PY_NONE = r"""\G((?:[^'"N]++|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|N(?!one))*+)None"""
_LENIENT = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


def _python_none_to_null(text: Column) -> Column:
    return F.when(F.instr(text, "None") > 0, F.regexp_replace(text, _PY_NONE, "$1null")).otherwise(text)


def parse_language_record(c: Column | str = "language") -> Column:
    """Parse language record text into ``struct<readable, entries>``.

    ``entries`` holds the raw ``(name, bytes)`` entries, empty for a record
    whose list is empty, ``None``/``null`` or missing; ``readable`` is false
    for a NULL cell or text that is not a readable record.
    """
    text = col_of(c)
    options = dict(_LENIENT, columnNameOfCorruptRecord="_corrupt_record")
    json = _python_none_to_null(text)
    record = F.from_json(json, _RECORD_SCHEMA, options)
    # As the only element of an array, a record followed by more text is no valid JSON or not alone.
    alone = F.size(F.from_json(F.concat(F.lit("["), json, F.lit("]")), "array<string>", _LENIENT)) == 1
    entries = F.coalesce(
        record["language"], F.array().cast("array<struct<name: string, bytes: string>>")
    )
    readable = text.isNotNull() & record["_corrupt_record"].isNull() & F.coalesce(alone, F.lit(False))
    return F.struct(readable.alias("readable"), entries.alias("entries"))


def record_names(record: Column) -> Column:
    """Entry names of a parsed record in stored order; NULL when unreadable."""
    return F.when(record["readable"], F.transform(record["entries"], lambda e: e["name"]))


def record_bytes(record: Column) -> Column:
    """Entry bytes of a parsed record as bigint (NULL where not an integer); NULL when unreadable."""
    return F.when(
        record["readable"], F.transform(record["entries"], lambda e: integer_text_to_long(e["bytes"]))
    )


def decode_language_record(c: Column | str = "language") -> Column:
    """Decode language record text into ``struct<language_name, language_bytes>``.

    Names keep their stored order, case and duplicates; bytes become bigint,
    NULL where an entry's bytes is not an integer.  A record whose list is
    empty, ``None``/``null`` or missing gives two empty lists.  A NULL cell or
    text that is not a readable record gives NULL for both lists.
    """
    record = parse_language_record(c)
    return F.struct(record_names(record).alias("language_name"), record_bytes(record).alias("language_bytes"))


def parse_language_list(c: Column | str = "language_name") -> Column:
    """Decode list text such as ``['C', 'Go']`` into ``array<string>``.

    NULL or malformed text gives NULL.
    """
    return F.from_json(_python_none_to_null(col_of(c)), "array<string>", _LENIENT)


def parse_bytes_list(c: Column | str = "language_bytes") -> Column:
    """Decode ``[12, None]`` into ``array<bigint>``; NULL or malformed text gives NULL."""
    raw = F.from_json(_python_none_to_null(col_of(c)), "array<string>", _LENIENT)
    return F.transform(raw, lambda x: integer_text_to_long(x))


def _python_str(x: Column) -> Column:
    """Render one string the way Python's ``repr`` does for plain text."""
    escaped = F.regexp_replace(x, r"\\", r"\\\\")
    has_single = F.instr(x, "'") > 0
    has_double = F.instr(x, '"') > 0
    single = F.concat(F.lit("'"), F.regexp_replace(escaped, "'", r"\\'"), F.lit("'"))
    double = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.when(x.isNull(), F.lit("None")).when(has_single & ~has_double, double).otherwise(single)


def render_python_list(c: Column | str) -> Column:
    """Render ``array<string>`` in Python list notation: ``['C', "Cap'n Proto"]``.

    An item is single-quoted unless it holds an apostrophe (and no double
    quote), in which case it is double-quoted; NULL items print as ``None`` and
    a NULL list stays NULL.
    """
    arr = col_of(c)
    return F.when(
        arr.isNotNull(),
        F.concat(F.lit("["), F.array_join(F.transform(arr, _python_str), ", "), F.lit("]")),
    )


def render_python_int_list(c: Column | str) -> Column:
    """Render ``array<bigint>`` as ``[12, None, 5]``; a NULL list stays NULL."""
    arr = col_of(c)
    items = F.transform(arr, lambda x: F.coalesce(x.cast("string"), F.lit("None")))
    return F.when(arr.isNotNull(), F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]")))


def distinct_names(c: Column | str = "language_name") -> Column:
    """The distinct non-NULL names of a list, sorted by code point."""
    return F.array_sort(F.array_distinct(F.filter(col_of(c), lambda x: x.isNotNull())))
