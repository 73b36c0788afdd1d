"""Evaluation metrics as one-pass aggregates.

Scored rows carry their truth and prediction on the same row, so no join
or positional zip is needed; each metric is one aggregate with partial
aggregation.  Empty inputs give null metrics rather than NaN or errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _wrong(label: str, prediction: str):
    return ~F.col(label).eqNullSafe(F.col(prediction))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``accuracy``, the share of rows predicted correctly."""
    return scored.agg(
        F.avg(F.when(_wrong(label, prediction), 0.0).otherwise(1.0)).alias("accuracy")
    )


def error_rate(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n_test, n_wrong, error, accuracy``; null rates without rows."""
    agg = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.count_if(_wrong(label, prediction)).cast("bigint").alias("n_wrong"),
    )
    error = F.try_divide(F.col("n_wrong").cast("double"), F.col("n_test").cast("double"))
    return agg.select("n_test", "n_wrong", error.alias("error"), (F.lit(1.0) - error).alias("accuracy"))


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``rmse``, root mean squared error (null without rows)."""
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("rmse")
    )


def split_metrics(
    scored: DataFrame, kind: str, split: str = "split", label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """``split, metric, value`` rows: row count and accuracy or RMSE per split.

    ``scored`` holds the scored rows of every split tagged in ``split``;
    one aggregate computes every split's metrics in a single scan.
    """
    if kind == "classification":
        metric_name = "accuracy"
        metric = F.avg(F.when(_wrong(label, prediction), 0.0).otherwise(1.0))
    else:
        metric_name = "rmse"
        metric = F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))
    per_split = scored.groupBy(split).agg(
        F.count(F.lit(1)).cast("double").alias("rows"), metric.alias(metric_name)
    )
    return per_split.unpivot([split], ["rows", metric_name], "metric", "value").select(
        F.col(split).alias("split"), "metric", F.col("value").cast("double").alias("value")
    )


def confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``label, prediction, n_rows`` for every pair that occurs."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def misclassified(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows whose prediction differs from the label."""
    return scored.filter(_wrong(label, prediction))
