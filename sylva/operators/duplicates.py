"""Repeated keys: exact repeats versus conflicting versions.

Each row is reduced to its key and a 128-bit fingerprint of all its
columns (two 64-bit xxHash sequences, with a null marker per column so
``(a, null)`` and ``(null, a)`` differ, NaN hashed canonically and -0.0
folded into 0.0).  Rows are then counted per ``(key, fingerprint)``:
partial aggregation collapses exact repeats on each partition, so only
small ``(key, fingerprint, count)`` rows are shuffled instead of whole
rows, and a hot key's copies never pile up in one task.  Two different
rows of one key share a fingerprint with probability about 2^-128.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _canonical(df: DataFrame, c: str) -> list[Column]:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        col = col + F.lit(0.0)
    return [col, col.isNull()]


def row_fingerprint(df: DataFrame, columns: list[str] | None = None) -> list[Column]:
    """Two 64-bit hashes that together identify a row's values."""
    parts = [x for c in (columns or df.columns) for x in _canonical(df, c)]
    return [F.xxhash64(*parts).alias("_fp1"), F.xxhash64(*reversed(parts)).alias("_fp2")]


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """``key, n_rows, n_versions, conflicting`` for keys on more than one row."""
    prints = df.select(F.col(key), *row_fingerprint(df))
    versions = prints.groupBy(key, "_fp1", "_fp2").agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
    )
    return per_key.filter(F.col("n_rows") > 1).withColumn("conflicting", F.col("n_versions") > 1)
