"""Scoring id-first lines as they arrive with the saved ten-class tree.

Header and malformed lines are skipped (and kept in a quarantine sink);
valid lines are de-duplicated by id in checkpointed state and scored, and
``id,prediction`` lines are appended to a text folder exactly once.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.sources.points import delimited_status
from sylva.sources.tables import LINES_SCHEMA
from sylva.streaming.common import StreamPaths, drain, file_source, start_append

FIELDS = 7


def start(spark: SparkSession, source_path: str, model_path: str, paths: StreamPaths,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    model = DecisionTreeClassificationModel.load(model_path)
    stream = file_source(spark, source_path, LINES_SCHEMA, max_files_per_trigger)
    tagged = stream.withColumn("status", delimited_status(F.col("value"), FIELDS, keyed=True))
    fields = F.transform(F.split(F.col("value"), ","), lambda f: F.trim(f))
    valid = tagged.filter(F.col("status") == "valid").select(
        fields[0].try_cast("bigint").alias("id"),
        array_to_vector(F.transform(F.slice(fields, 2, FIELDS - 1), lambda f: f.try_cast("double"))).alias("features"),
    )
    scored = model.transform(valid.dropDuplicates(["id"])).select(
        F.concat(F.col("id").cast("string"), F.lit(","), F.col("prediction").cast("string")).alias("value")
    )
    q_out = start_append(scored, "text", paths.output, paths.checkpoint("scores"), available_now)
    q_bad = start_append(
        tagged.filter(F.col("status") != "valid"), "parquet", paths.quarantine, paths.checkpoint("quarantine"), available_now
    )
    return q_out, q_bad


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """``id, prediction`` from written ``id,prediction`` lines."""
    lines = spark.read.text(path)
    return lines.select(
        F.substring_index("value", ",", 1).try_cast("bigint").alias("id"),
        F.substring_index("value", ",", -1).try_cast("double").alias("prediction"),
    )


def run(spark: SparkSession, source_path: str, model_path: str, paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    drain(*start(spark, source_path, model_path, paths, max_files_per_trigger))
    return read_scores(spark, paths.output)
