"""Parsing CSV exports of the feeds into typed bronze rows.

Rules: line 1 of each file is a header and is skipped whatever its text;
blank lines are skipped; one trailing carriage return is removed; a line
splits at every comma and quotes are ordinary characters.  A line is good when
it has exactly one field per column of its feed and every number field is
empty or an integer within its declared type (surrounding spaces allowed).
Empty fields become NULL; text fields keep their text exactly.  Exports of all
feeds together also hold dates, written ``yyyy-MM-dd``, and limit texts to 50
characters.  Other lines are rejects, kept with their file, line number and
reason.  A file with more than
``max_errors`` rejects fails the load.

Parsing is a projection with built-in functions (``split``, ``try_cast``),
so it runs in whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import BRONZE, BRONZE_TEXT_LENGTH

CSV_FIELDS = tuple(f.name for f in BRONZE["crm_sales_details"].fields)
NUMBER_TYPES = {f.name: f.dataType.simpleString() for f in BRONZE["crm_sales_details"].fields
                if f.dataType.simpleString() in ("int", "bigint")}
TEXT_FIELDS = tuple(n for n in CSV_FIELDS if n not in NUMBER_TYPES)

# Most rejected lines a single file may have before its load fails.
DEFAULT_MAX_ERRORS = 10


class TooManyRejects(ValueError):
    """Raised when a file has more rejected lines than allowed."""

    condition, sql_state = "TOO_MANY_REJECTS", "22000"


def data_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines: header (line 1) and blank lines removed, one trailing CR dropped; ``keep`` names more columns."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return (lines.filter(F.col("line_no") != 1)
            .select("file_name", "line_no", *keep, text.alias("line"))
            .filter(F.trim(F.col("line")) != F.lit("")))


def csv_fields(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines with their comma-split fields (``_ll_fields``) and field count.

    The split array is produced by a generator (one output row per line), so
    the optimizer keeps it as a column instead of re-splitting the line for
    every field that reads it.
    """
    parts = F.split(F.col("line"), ",", -1)
    split = data_lines(lines, keep).select("file_name", "line_no", *keep, "line",
                                     F.inline(F.array(F.struct(parts.alias("_ll_fields")))))
    return split.withColumn("_ll_field_count", F.size("_ll_fields"))


# An integer field: optional sign and decimal digits only, once outer spaces are removed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def integer_value(raw, type_name: str):
    """The integer a text field spells (outer spaces removed), or NULL when it is not one or does not fit."""
    text = F.trim(raw)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _typed_field(raw: Column, name: str, kind: T.DataType, max_length: int | None) -> tuple[Column, Column]:
    """The value a raw field spells under its declared type, and the problem that makes it a reject (or NULL)."""
    if isinstance(kind, T.StringType):
        problem = F.lit(None).cast("string")
        if max_length is not None:
            problem = F.when(F.char_length(raw) > max_length, F.lit(f"more than {max_length} characters: {name}"))
        return F.when(raw != F.lit(""), raw), problem
    text, type_name = F.trim(raw), kind.simpleString()
    if isinstance(kind, (T.DateType, T.TimestampNTZType)):
        parsed, what = F.when(text.rlike(DATE_TEXT), text.try_cast("date")).cast(kind), "a date"
    else:
        parsed, what = integer_value(raw, type_name), f"an integer of type {type_name}"
    value = F.when(text != F.lit(""), parsed)
    return value, F.when((text != F.lit("")) & value.isNull(), F.lit(f"not {what}: {name}"))


def _typed_fields(feed: str, max_length: int | None = None) -> tuple[dict[str, Column], Column]:
    """The columns of ``feed`` read from the split fields, and the reason to reject the line (or NULL)."""
    fields = BRONZE[feed].fields
    typed = {f.name: _typed_field(F.get("_ll_fields", F.lit(i)), f.name, f.dataType, max_length) for i, f in enumerate(fields)}
    wrong_count = F.when(F.col("_ll_field_count") != len(fields),
                         F.concat(F.lit(f"expected {len(fields)} fields, found "), F.col("_ll_field_count").cast("string")))
    return {name: value for name, (value, _) in typed.items()}, F.coalesce(wrong_count, *[p for _, p in typed.values()])


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Every data line of sales exports, typed: ``file_name, line_no``, the sales columns, ``line``, ``reason``.

    ``reason`` is NULL for good lines; only rejected ones keep their raw text in ``line``.
    """
    typed, reason = _typed_fields("crm_sales_details")
    checked = csv_fields(lines).select("file_name", "line_no", *[c.alias(n) for n, c in typed.items()], "line",
                                       reason.alias("reason"))
    return checked.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Every data line of exports of all feeds, each typed by the schema of the feed it names.

    ``lines`` has ``file_name, line_no, feed, line``; lines of unknown feeds are left out.  The result
    has one column per column of any feed, NULL for the lines of other feeds, besides ``file_name``,
    ``line_no``, ``feed``, and ``line`` and ``reason`` as ``parse_sales_lines`` gives them.  All feeds
    are parsed in one projection over one scan.
    """
    feed = F.col("feed")
    values: dict[str, Column] = {}
    reason = F.lit(None).cast("string")
    for name in BRONZE:
        typed, problem = _typed_fields(name, BRONZE_TEXT_LENGTH)
        reason = F.when(feed == name, problem).otherwise(reason)
        for column, value in typed.items():
            values[column] = F.when(feed == name, value).otherwise(values.get(column, F.lit(None)))
    checked = csv_fields(lines.filter(feed.isin(*BRONZE)), keep=("feed",)).select(
        "file_name", "line_no", "feed", *[c.alias(n) for n, c in values.items()], "line", reason.alias("reason"))
    return checked.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def parse_sales_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into typed rows and rejects.

    Returns ``(rows, rejects)``.  ``rows`` has ``file_name, line_no`` and the
    nine sales fields with their bronze types; ``rejects`` has ``file_name,
    line_no, line, reason``.
    """
    checked = parse_sales_lines(lines)
    rows = checked.filter(F.col("reason").isNull()).select("file_name", "line_no", *CSV_FIELDS)
    rejects = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return rows, rejects


def check_reject_limit(rejects: DataFrame, max_errors: int = DEFAULT_MAX_ERRORS) -> None:
    """Fail when any file has more than ``max_errors`` rejected lines."""
    over = (rejects.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejects"))
            .filter(F.col("rejects") > max_errors).orderBy("file_name").limit(20).collect())
    if over:
        listed = ", ".join(f"{r['file_name']} ({r['rejects']})" for r in over)
        raise TooManyRejects(f"more than {max_errors} rejected lines in: {listed}")


def csv_ingest(lines: DataFrame, max_errors: int = DEFAULT_MAX_ERRORS) -> tuple[DataFrame, DataFrame]:
    """Parse export lines and enforce the per-file reject limit; returns ``(rows, rejects)``."""
    rows, rejects = parse_sales_csv(lines)
    check_reject_limit(rejects, max_errors)
    return rows, rejects
