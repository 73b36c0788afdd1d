"""Category dictionaries that grow with each delivery and never renumber a level.

A dictionary is a folder with one small table for each delivery: its levels, their counts
in it, and an index for those that no earlier delivery had.  So a new delivery costs one
scan of its own rows; earlier data isn't read again, and what was indexed before stays valid.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators.categories import level_counts
from sylva.operators.ranking import ranked

SAVED = "column_name string, level string, level_index int, n_rows long, delivery int, attempt string"


def saved_levels(spark: SparkSession, path: str) -> DataFrame:
    """What each delivery brought; empty where nothing is saved yet.

    If two jobs added the same delivery at once, one of their tables counts.
    """
    try:
        levels = spark.read.schema(SAVED).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SAVED)
    first = levels.groupBy("delivery").agg(F.min("attempt").alias("attempt"))
    return levels.join(F.broadcast(first), ["delivery", "attempt"], "left_semi")


def add_delivery(rows: DataFrame, columns: list[str], path: str, delivery: int) -> None:
    """Add the levels of ``rows`` to the dictionaries of ``columns`` below ``path``.

    New levels follow a column's last index by descending count, ties by level.  A
    delivery that is already there changes nothing.
    """
    saved = saved_levels(rows.sparkSession, path)
    if not saved.where(F.col("delivery") == delivery).isEmpty():
        return
    known = saved.where("level_index IS NOT NULL")
    lasts = known.groupBy("column_name").agg((F.max("level_index") + 1).alias("start"))
    seen = known.select("column_name", "level", F.lit(True).alias("seen"))
    counts = level_counts([rows], columns).join(seen, ["column_name", "level"], "left")
    # Known levels are ranked after the new ones and get no index.
    order = [F.coalesce("seen", F.lit(False)).asc(), F.col("n_rows").desc(), F.col("level").asc()]
    index = F.when(F.col("seen").isNull(), F.col("place") + F.coalesce("start", F.lit(0)))
    ranked(counts, ["column_name"], order, "place").join(lasts, "column_name", "left").select(
        "column_name", "level", index.alias("level_index"), "n_rows"
    ).write.parquet(f"{path}/delivery={delivery}/attempt={uuid.uuid4().hex}")


def dictionaries(spark: SparkSession, path: str) -> DataFrame:
    """``column_name, level, level_index, delivery, n_rows``: the first delivery of each level, its count over all."""
    return saved_levels(spark, path).groupBy("column_name", "level").agg(
        F.max("level_index").alias("level_index"),
        F.min(F.when(F.col("level_index").isNotNull(), F.col("delivery"))).alias("delivery"),
        F.sum("n_rows").alias("n_rows"),
    )
