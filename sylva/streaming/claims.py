"""Preparing new claims as they arrive.

The level dictionaries are fitted in batch (on training plus new claims)
and applied unchanged to every micro-batch.  Rows with a null or NaN, or with
a level that no dictionary holds, go to a quarantine sink, where
``unknown_levels`` names the columns of such levels; the other rows become ``id, features`` in the model's
feature order and are appended to an output table, repeats kept.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators.missing import incomplete
from sylva.sources.tables import CLAIM_TEST_SCHEMA
from sylva.streaming.common import StreamPaths, drain, file_source, start_append


def start(spark: SparkSession, source_path: str, indexer: PipelineModel, features: list[str],
          paths: StreamPaths, max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = file_source(spark, source_path, CLAIM_TEST_SCHEMA, max_files_per_trigger)
    # Kept apart, an unknown level (or a null) gets the number after the last known one.
    keeping = PipelineModel([stage.copy().setHandleInvalid("keep") for stage in indexer.stages])
    unknown = [
        F.when(F.col(c).isNotNull() & (F.col(index) >= len(levels)), F.lit(c))
        for stage in keeping.stages
        for c, index, levels in zip(stage.getInputCols(), stage.getOutputCols(), stage.labelsArray, strict=True)
    ]
    judged = keeping.transform(stream.withColumn("incomplete", incomplete(stream))).withColumn(
        "unknown_levels", F.array_compact(F.array(*unknown))
    )
    bad = F.col("incomplete") | (F.size("unknown_levels") > 0)
    rows = judged.filter(~bad).select(
        "id", F.array(*[F.col(f).cast("double") for f in features]).alias("features")
    )
    q_out = start_append(rows, "parquet", paths.output, paths.checkpoint("rows"), available_now)
    q_bad = start_append(judged.filter(bad).select(*stream.columns, "unknown_levels"), "parquet", paths.quarantine, paths.checkpoint("quarantine"), available_now)
    return q_out, q_bad


def run(spark: SparkSession, source_path: str, indexer: PipelineModel, features: list[str],
        paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    drain(*start(spark, source_path, indexer, features, paths, max_files_per_trigger))
    return spark.read.parquet(paths.output).select("id", "features")
