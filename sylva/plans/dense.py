"""Regression trees on labelled-point lines.

Lines in any of the three labelled-point forms are parsed; malformed lines
and rows whose width differs from the expected one are rejected and
counted.  A fifth of the rows is held out by a hash of the line text (equal
lines fall together), a variance tree (depth 5, 32 bins) is trained on the
rest, and RMSE is reported on both parts.  As in the classification job,
slots with at most ten distinct values are treated as categorical.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import trees
from sylva.operators.sinks import write_rejects
from sylva.operators.splits import train_test
from sylva.plans.evaluate import Evaluation, train_and_evaluate
from sylva.session import fresh_path
from sylva.sources.points import parse_points
from sylva.sources.tables import read_table

WIDTH = 6
FRAC_TEST = 0.2
MAX_CATEGORIES = 10
DENSE_TREE = dict(algo="regression", impurity="variance", max_depth=5, max_bins=32)


def rows_of_width(lines: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Labelled points with ``width`` features, and all other lines."""
    rows, rejected = parse_points(lines)
    wrong = rows.filter(F.col("_width") != width).select(F.col("_text").alias("value"))
    return rows.filter(F.col("_width") == width), rejected.unionByName(wrong)


def evaluate(
    lines: DataFrame,
    width: int = WIDTH,
    frac_test: float = FRAC_TEST,
    params: trees.TreeParams | None = None,
    test_lines: DataFrame | None = None,
    target: Column | None = None,
) -> Evaluation:
    """Train a tree, by default a regression tree, on labelled-point ``lines`` and evaluate it.

    Without ``test_lines`` a ``frac_test`` share of the rows is held out.  ``target``, an
    expression over ``label``, is learnt instead of the label itself.
    """
    rows, rejected = rows_of_width(lines, width)
    given = None
    if test_lines is not None:
        given, more = rows_of_width(test_lines, width)
        rejected = rejected.unionByName(more)
    train, test = (
        part.select((F.col("label") if target is None else target).alias("label"), array_to_vector("features").alias("features"))
        for part in train_test(rows, given, frac_test, F.col("_text"))
    )
    model, table = train_and_evaluate(train, test, params or trees.TreeParams(**DENSE_TREE), MAX_CATEGORIES)
    return Evaluation(table, rejected, model)


def evaluate_table(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Rows and RMSE of the labelled-point regression tree on training and held-out rows.

    Rejected lines and their number go to ``rejects``.
    """
    result = evaluate(read_table(spark, data_dir, "dense_lines"))
    write_rejects(result.rejected, rejects or fresh_path(spark, "dense-rejected"))
    return result.metrics


def parsed_points(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """``label, features`` of every accepted labelled-point line; the others go to ``rejects``."""
    rows, rejected = parse_points(read_table(spark, data_dir, "dense_lines"))
    write_rejects(rejected, rejects or fresh_path(spark, "dense-rejected"))
    return rows.select("label", "features")
