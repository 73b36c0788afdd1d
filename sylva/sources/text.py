"""General readers for the formats decision-tree jobs start from.

These are thin on purpose: Spark's own readers do the work, and the
functions only fix the options the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sylva.sources.libsvm import read_svm_lines
from sylva.sources.points import parse_points


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), from any Hadoop-readable path."""
    return spark.read.text(path)


def read_csv_strings(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Comma-separated file with a header; every column a string."""
    return spark.read.csv(path, header=header, inferSchema=False)


def read_csv_typed(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Comma-separated file with a header and typed columns.

    Pass ``schema`` in production; without it Spark infers the types with an
    extra scan of the file.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Spark's LIBSVM reader: ``label, features`` with sparse vectors.

    The reader fails on any malformed line; use
    :func:`sylva.sources.libsvm.read_svm_lines` for dirty input.  A given
    ``num_features`` skips the width scan and makes test vectors match
    training vectors.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", int(num_features))
    return reader.load(path)


def load_dataset(
    spark: SparkSession, path: str, data_format: str = "libsvm", num_features: int | None = None
):
    """Read labelled rows in ``libsvm`` or ``dense`` (labelled-point) format.

    Returns ``(rows, rejected, width)``; rows carry ``label`` and either
    sparse arrays (libsvm) or a dense ``features`` array.  Any other format
    is an error.  For the dense format the width of every row is checked
    against ``num_features`` when one is given.
    """
    lines = spark.read.text(path)
    if data_format == "libsvm":
        return read_svm_lines(lines, num_features)
    if data_format == "dense":
        from pyspark.sql import functions as F

        rows, rejected = parse_points(lines)
        if num_features is not None:
            wrong = rows.filter(F.col("_width") != num_features)
            rows = rows.filter(F.col("_width") == num_features)
            rejected = rejected.unionByName(wrong.select(F.col("_text").alias("value")))
        return rows, rejected, num_features
    raise ValueError(f"unknown data format {data_format!r}; use 'libsvm' or 'dense'")


def from_range(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """Integers ``lo`` to ``hi``, both ends included, as column ``id``."""
    return spark.range(lo, hi + 1)


def from_values(spark: SparkSession, rows, schema) -> DataFrame:
    """Distribute a small in-memory collection as a DataFrame."""
    return spark.createDataFrame(rows, schema)
