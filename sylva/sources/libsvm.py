"""LIBSVM text lines: validation, parsing and vector width.

A line is ``label index:value index:value ...``.  Spark's own LIBSVM
reader fails a whole job on the first malformed line, so lines are checked
and parsed with column expressions instead: every line gets a status, bad
lines can be routed to a quarantine, and valid ones become
``label, size, indices, values`` rows with zero-based indices.

Statuses, first match wins (after trimming spaces):

``empty``, ``comment`` (starts with ``#``), ``bad_number`` (label not a
number or a pair not ``integer:number``), ``bad_index`` (an index below 1),
``not_ascending`` (indices not strictly ascending), ``too_wide`` (only when
a width is given: an index above it), else ``valid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.numbers import INTEGER, NUMBER

# A whole line of well-formed tokens: a number, then integer:number pairs.
# The repetition is possessive: it never backtracks, so long lines need no stack.
LINE_RE = f"^{NUMBER}(?: +{INTEGER}:{NUMBER})*+$"
# A pair whose index is zero or negative.
LOW_INDEX_RE = r"(?:^| )(?:-[0-9]+|\+?0+):"
# Index and value of every pair.
INDEX_RE = f" ([+-]?[0-9]+):"
VALUE_RE = f":({NUMBER})"
STATUSES = ["empty", "comment", "bad_number", "bad_index", "not_ascending", "too_wide", "valid"]
MAX_INDEX = 2**31 - 1


def _indices(text: Column) -> Column:
    """One-based pair indices of a trimmed, well-formed line (bigint, null on overflow)."""
    return F.regexp_extract_all(text, F.lit(INDEX_RE), 1).try_cast("array<bigint>")


def line_status(value: Column, width: Column | int | None = None) -> Column:
    """Status of a LIBSVM line (see module docstring).

    Checks are whole-line regular expressions and native array functions,
    so every step runs in generated code and the line is split once.
    """
    text = F.trim(value)
    idx = _indices(text)
    status = (
        F.when(value.isNull() | (text == ""), "empty")
        .when(text.startswith("#"), "comment")
        .when(~text.rlike(LINE_RE), "bad_number")
        .when(
            text.rlike(LOW_INDEX_RE) | F.exists(idx, lambda i: i.isNull() | (i > MAX_INDEX)),
            "bad_index",
        )
        .when(idx != F.array_sort(F.array_distinct(idx)), "not_ascending")
    )
    if width is not None:
        w = width if isinstance(width, Column) else F.lit(width)
        status = status.when(F.coalesce(F.array_max(idx), F.lit(0)) > w, "too_wide")
    return status.otherwise("valid")


def with_status(lines: DataFrame, width: Column | int | None = None) -> DataFrame:
    """Add a ``status`` column to a table of lines (``value``)."""
    return lines.withColumn("status", line_status(F.col("value"), width))


def parse_pairs(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse valid lines into ``label, indices (zero-based), values, width``.

    ``width`` is the line's largest one-based index (0 without pairs);
    columns named in ``keep`` pass through.  Call only on lines whose
    status is ``valid``.
    """
    keep = list(keep or [])
    text = F.trim(F.col("value"))
    one_based = F.regexp_extract_all(text, F.lit(INDEX_RE), 1).try_cast("array<int>")
    return lines.select(
        *keep,
        text.alias("_text"),
        F.regexp_extract(text, f"^({NUMBER})", 1).try_cast("double").alias("label"),
        one_based.alias("_one_based"),
        F.regexp_extract_all(text, F.lit(VALUE_RE), 1).try_cast("array<double>").alias("values"),
    ).select(
        *keep,
        "_text",
        "label",
        F.transform("_one_based", lambda i: i - 1).alias("indices"),
        "values",
        F.coalesce(F.array_max("_one_based"), F.lit(0)).alias("width"),
    )


def training_width(valid_rows: DataFrame) -> int:
    """Largest one-based index over all valid rows: the vector size."""
    row = valid_rows.agg(F.max("width").alias("w")).first()
    return int(row["w"] or 0)


def read_svm_lines(lines: DataFrame, width: int | None = None, keep: list[str] | None = None):
    """Split lines into parsed valid rows and a quarantine.

    Returns ``(rows, quarantine, size)``: rows hold ``label, size, indices,
    values`` (plus the trimmed text in ``_text`` for keyed splits, and the
    columns named in ``keep``); the
    quarantine holds ``value, status`` of every other line.  When ``width``
    is None it is inferred as the largest index of the valid lines, which
    costs one aggregate pass; a given width also rejects wider lines.
    """
    tagged = with_status(lines, width)
    bad = tagged.filter(F.col("status") != "valid").select("value", "status")
    parsed = parse_pairs(tagged.filter(F.col("status") == "valid"), keep)
    size = training_width(parsed) if width is None else int(width)
    rows = parsed.select(
        *(keep or []),
        "label", F.lit(size).cast("int").alias("size"), "indices", "values", "_text"
    )
    return rows, bad, size
