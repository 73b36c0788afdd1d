"""Candidate split thresholds of continuous features.

For each column the k-th of ``n_bins`` candidates is an approximate
k/n_bins quantile (Greenwald-Khanna sketches merged across partitions, one
pass, no sort).  A column with fewer distinct values than bins gets every
distinct value but the largest, exactly, as Spark's tree learner does.
Columns are unpivoted into ``(column_name, value)`` pairs so each column
has its own sketch in a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quantile_thresholds(df: DataFrame, columns: list[str], n_bins: int = 32, accuracy: int = 1000) -> DataFrame:
    """``column_name, k, threshold`` with thresholds rising strictly in k.

    ``accuracy`` bounds the sketch's rank error by n / ``accuracy`` (0.1% of
    the rows by default).
    """
    probs = [k / n_bins for k in range(1, n_bins)]
    long = (
        df.select(*[F.col(c).cast("double").alias(c) for c in columns])
        .unpivot([], columns, "column_name", "value")
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
    )
    sketches = long.groupBy("column_name").agg(
        F.percentile_approx("value", probs, accuracy).alias("q"),
        F.approx_count_distinct("value", 0.01).alias("n_est"),
    )
    approx = (
        sketches.select("column_name", "n_est", F.posexplode("q").alias("pos", "threshold"))
        .groupBy("column_name", "n_est", "threshold")
        .agg((F.min("pos") + 1).cast("int").alias("k"))
    )
    # Columns that may have fewer distinct values than bins are settled
    # exactly; their distinct values are few by construction.
    few = sketches.filter(F.col("n_est") <= 2 * n_bins).select("column_name")
    exact_vals = long.join(F.broadcast(few), "column_name", "left_semi").distinct()
    per_col = Window.partitionBy("column_name")
    exact = (
        exact_vals.withColumn("_n", F.count(F.lit(1)).over(per_col))
        .withColumn("_max", F.max("value").over(per_col))
        .filter(F.col("_n") < n_bins)
    )
    ordered = Window.partitionBy("column_name").orderBy("value")
    exact_rows = exact.filter(F.col("value") < F.col("_max")).select(
        "column_name", F.row_number().over(ordered).cast("int").alias("k"), F.col("value").alias("threshold")
    )
    approx_rows = approx.join(exact.select("column_name").distinct(), "column_name", "left_anti").select(
        "column_name", "k", "threshold"
    )
    return approx_rows.unionByName(exact_rows)
