"""Decoding of the author and committer JSON records of the commit export.

A record is readable when the cell is strict JSON (double quotes only) whose
top-level key, ``author`` or ``committer`` in exact case, holds an object
with the keys ``name``, ``email``, ``time_sec`` and ``date``, and ``date`` is
an object.  ``tz_offset``, ``date.seconds`` and ``date.nanos`` may be absent.
Text after the object makes a record unreadable, and so does a wrapper that
is a string holding JSON.  An unreadable record gives NULL in all six outputs; a key that is present
with the value ``null`` gives NULL only in its own output.

Decoding runs as three narrow projections, so each JSON text is parsed once:
the cell, then the wrapper object (its keys and typed fields), then the
outputs.  Writing the outputs as one expression would re-parse the cell for
every output, because parses inside conditional branches are not shared.
The decoded record also passes through a one-row generator, which keeps
filters on decoded fields from being pushed below the parse and repeating it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codecensus.functions.text import integer_text_to_long

REQUIRED_KEYS = ("name", "email", "time_sec", "date")
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
_INNER = (
    "struct<name: string, email: string, time_sec: string, tz_offset: string, "
    "date: struct<seconds: string, nanos: string>>"
)


def _stage_cell(cell: Column, role: str, flag_malformed: bool) -> Column:
    """Parse the cell: wrapper text and, when asked, whether the text was strict JSON.

    Text that is not strict JSON yields no wrapper either way; keeping the
    raw text of such cells (to tell "malformed" from "incomplete") costs a
    second copy per row, so it is done only when the reason is wanted.
    """
    # As the only element of an array, a record followed by more text is no valid JSON or not alone.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), cell, F.lit("]"))) == 1, F.lit(False))
    is_object = cell.rlike(rf'"{role}"\s*:\s*\{{')
    if flag_malformed:
        outer = F.from_json(cell, f"struct<{role}: string, _corrupt_record: string>", _STRICT)
        malformed = cell.isNotNull() & (outer["_corrupt_record"].isNotNull() | ~alone)
    else:
        options = {k: v for k, v in _STRICT.items() if k != "columnNameOfCorruptRecord"}
        outer = F.from_json(cell, f"struct<{role}: string>", options)
        malformed = F.lit(False)
    return F.struct(cell.isNull().alias("is_null"), malformed.alias("malformed"), F.when(alone & is_object, outer[role]).alias("wrapper"))


def _stage_wrapper(stage: Column) -> Column:
    """Parse the wrapper object: its keys and its fields as text."""
    return F.struct(
        stage["is_null"].alias("is_null"),
        stage["malformed"].alias("malformed"),
        F.json_object_keys(stage["wrapper"]).alias("keys"),
        F.from_json(stage["wrapper"], _INNER, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}).alias("inner"),
    )


def _readable(stage: Column) -> Column:
    keys = stage["keys"]
    has_keys = F.lit(True)
    for k in REQUIRED_KEYS:
        has_keys = has_keys & F.array_contains(keys, k)
    ok = ~stage["is_null"] & ~stage["malformed"] & has_keys & stage["inner"]["date"].isNotNull()
    return F.coalesce(ok, F.lit(False))


def _problem(stage: Column) -> Column:
    return (
        F.when(stage["is_null"], F.lit("null"))
        .when(stage["malformed"], F.lit("malformed"))
        .when(~_readable(stage), F.lit("incomplete"))
    )


def with_identity(
    df: DataFrame,
    column: str,
    role: str,
    names: tuple[str, ...],
    problem: str | None = None,
    drop_source: bool = True,
    barrier: bool = True,
) -> DataFrame:
    """Add the six typed outputs of ``role`` decoded from ``column``.

    ``names`` gives the output names for name, email, time_sec, tz_offset,
    date seconds and date nanos, in that order.  With ``problem`` set, a
    column of that name holds ``null``/``malformed``/``incomplete`` for an
    unreadable record and NULL for a readable one.  ``barrier`` passes the
    decoded record through a one-row generator so later filters cannot be
    pushed below the parse; a job that filters nothing (writing the cleaned
    table) turns it off and saves a copy of every row.
    """
    tmp = f"__{role}_identity"
    staged = df.withColumn(tmp, _stage_cell(F.col(column), role, flag_malformed=problem is not None))
    staged = staged.withColumn(tmp, _stage_wrapper(F.col(tmp)))
    # Pass the decoded record through a one-row generator.  A filter on a
    # decoded field can then be pushed no lower than this point, so it reads
    # the decoded record instead of parsing the JSON a second time.
    if barrier:
        staged = staged.withColumn(tmp, F.explode_outer(F.array(F.col(tmp))))
    stage = F.col(tmp)
    inner = stage["inner"]
    ok = _readable(stage)
    values = [
        inner["name"],
        inner["email"],
        integer_text_to_long(inner["time_sec"]),
        integer_text_to_long(inner["tz_offset"]),
        integer_text_to_long(inner["date"]["seconds"]),
        integer_text_to_long(inner["date"]["nanos"]),
    ]
    out = staged.withColumns({n: F.when(ok, v) for n, v in zip(names, values)})
    if problem:
        out = out.withColumn(problem, _problem(stage))
    out = out.drop(tmp)
    return out.drop(column) if drop_source else out
