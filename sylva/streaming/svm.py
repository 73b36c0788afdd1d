"""Validating LIBSVM lines as they arrive.

Each line gets its status (without the width rule, which needs the whole
training file); valid lines are appended to a clean text sink and every
other line, with its status, to a quarantine sink.  Counts per status are
read from the two sinks, whose commit logs make a restarted job count no
line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.sources.libsvm import line_status
from sylva.sources.tables import LINES_SCHEMA
from sylva.streaming.common import StreamPaths, drain, file_source, start_append


def start(spark: SparkSession, source_path: str, paths: StreamPaths,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = file_source(spark, source_path, LINES_SCHEMA, max_files_per_trigger)
    tagged = stream.withColumn("status", line_status(F.col("value")))
    q_clean = start_append(
        tagged.filter(F.col("status") == "valid").select("value"), "text", paths.output, paths.checkpoint("clean"), available_now
    )
    q_bad = start_append(
        tagged.filter(F.col("status") != "valid"), "parquet", paths.quarantine, paths.checkpoint("quarantine"), available_now
    )
    return q_clean, q_bad


def status_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``status, n_lines`` over everything the sinks hold."""
    clean = spark.read.text(paths.output).select(F.lit("valid").alias("status"))
    bad = spark.read.schema("value string, status string").parquet(paths.quarantine).select("status")
    return clean.unionByName(bad).groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))


def run(spark: SparkSession, source_path: str, paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    drain(*start(spark, source_path, paths, max_files_per_trigger))
    return status_counts(spark, paths)
