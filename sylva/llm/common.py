"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.session import fresh_path

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Characters of text that a Python worker handles at a time.
BLOCK_CHARS = 2_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    The copy survives lost executors, cuts the lineage and fixes values that
    must not change when a task runs again.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, name: str, rows: int = 100_000) -> DataFrame:
    """``df`` staged; joins send it to every executor if it has at most ``rows`` rows.

    A large table joined to it then stays where it is, however its keys are spread.
    """
    df = staged(df, name)
    return F.broadcast(df) if df.count() <= rows else df


def with_running_sum(
    df: DataFrame, value: Column, group: list[str], order: list[str], name: str = "before",
    buckets: int = 4096,
) -> DataFrame:
    """Add the sum of ``value`` over earlier rows of the same group.

    ``order[0]`` must be a 64-bit integer that is spread evenly, such as a
    hash.  Its range is cut into ``buckets``; a group's bucket totals give each
    bucket its start, so one large group is worked on by many tasks.
    """
    # Arithmetic shift keeps the sign, so buckets follow the order of values.
    width = 64 - (buckets - 1).bit_length()
    df = df.withColumn("_bucket", F.shiftright(F.col(order[0]), width)).withColumn("_value", value)
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_total"))
        .withColumn("_start", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
        .drop("_total")
    )
    within = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    left, right = df.alias("l"), starts.alias("r")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*group, "_bucket"]]
    joined = left.join(right, same).select("l.*", "r._start")
    before = F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0))
    return joined.withColumn(name, before).drop("_bucket", "_value", "_start")


def text_blocks(batches: Iterator[pd.DataFrame], *columns: str) -> Iterator[tuple[list[str], list[list]]]:
    """Texts, null as empty, and the values of other columns in blocks of bounded length."""
    texts, values, chars = [], [[] for _ in columns], 0
    for batch in batches:
        others = [batch[c].astype("Int64") if batch[c].dtype != object else batch[c] for c in columns]
        for text, *row in zip(batch["text"], *others, strict=True):
            texts.append(text or "")
            for column, value in zip(values, row, strict=True):
                column.append(value)
            chars += len(texts[-1])
            if chars >= BLOCK_CHARS:
                yield texts, values
                texts, values, chars = [], [[] for _ in columns], 0
    if texts:
        yield texts, values
