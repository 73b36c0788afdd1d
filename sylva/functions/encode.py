"""Text encodings of labelled rows.

LIBSVM lines are ``label 1:v1 2:v2 ...`` with one-based indices.  Building
them from named columns keeps zeros and reads the label from its column,
never from a position.  Nulls are rejected up front because
``concat_ws`` would silently skip them and shift every later field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    """Integral doubles below 1e15 without decimals, others in Spark's decimal text."""
    integral = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(integral, c.cast("bigint").cast("string")).otherwise(c.cast("string"))


def libsvm_line(label: Column, features: list[Column]) -> Column:
    """``label 1:f1 2:f2 ...`` with every feature kept, zeros included.

    Null when the label or any feature is null, so callers can route such
    rows to a quarantine instead of writing a shifted line.
    """
    parts = [_text(label.cast("double"))]
    for i, f in enumerate(features, start=1):
        parts += [F.lit(f" {i}:"), _text(f.cast("double"))]
    return F.concat(*parts)


def libsvm_line_unlabeled(features: list[Column]) -> Column:
    """A LIBSVM line with the placeholder label 0 (for rows to be scored)."""
    return libsvm_line(F.lit(0), features)


def libsvm_sparse_line(label: Column, indices: Column, values: Column) -> Column:
    """``label i:v ...`` from zero-based ``indices`` and ``values`` arrays."""
    pairs = F.arrays_zip(indices.alias("i"), values.alias("v"))
    body = F.transform(pairs, lambda p: F.concat((p["i"] + 1).cast("string"), F.lit(":"), _text(p["v"])))
    return F.concat_ws(" ", _text(label.cast("double")), F.array_join(body, " "))


def csv_line(fields: list[Column]) -> Column:
    """Comma-separated fields; a null field becomes empty."""
    return F.concat_ws(",", *[F.coalesce(f.cast("string"), F.lit("")) for f in fields])
