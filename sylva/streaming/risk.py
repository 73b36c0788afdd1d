"""Scoring risk records as they arrive.

The saved risk classifier (assembler, slot dictionary, tree, label
decoder) is loaded once and applied to every micro-batch.  Records with
unusable feature cells go to a quarantine sink; usable ones are
de-duplicated by id in checkpointed state, so a record delivered twice, or
again after a restart, yields no second prediction.  There is no event-time
watermark: late records are scored like any other, never dropped.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.numbers import integral_code
from sylva.sources.tables import RISK_FEATURES, RISK_PREVIEW_SCHEMA
from sylva.streaming.common import StreamPaths, drain, file_source, start_append


def _coded(stream: DataFrame) -> DataFrame:
    return stream.select("id", *[integral_code(F.col(c)).cast("double").alias(c) for c in RISK_FEATURES])


def start(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the scoring and quarantine queries; returns both."""
    model = PipelineModel.load(model_path)
    stream = file_source(spark, source_path, RISK_PREVIEW_SCHEMA, max_files_per_trigger)
    coded = _coded(stream)
    usable = F.lit(True)
    for c in RISK_FEATURES:
        usable = usable & F.col(c).isNotNull()
    scored = model.transform(coded.filter(usable).dropDuplicates(["id"])).select("id", "predicted_label")
    unusable = F.lit(False)
    for c in RISK_FEATURES:
        unusable = unusable | integral_code(F.col(c)).isNull()
    q_out = start_append(scored, "parquet", paths.output, paths.checkpoint("scores"), available_now)
    q_bad = start_append(stream.filter(unusable), "parquet", paths.quarantine, paths.checkpoint("quarantine"), available_now)
    return q_out, q_bad


def start_daily_counts(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start counting records per UTC day of arrival and predicted class.

    Counts stay in checkpointed state without a watermark, so a late record still changes its own day.
    Each batch appends the counts that it changed, under its number.  A batch repeated after a failure
    appends the same rows again, which :func:`daily_counts` doesn't count twice.
    """
    model = PipelineModel.load(model_path)
    stream = file_source(spark, source_path, RISK_PREVIEW_SCHEMA, max_files_per_trigger)
    # Days since 1970 in UTC, whatever the session's time zone is.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    coded = stream.select("id", day.alias("day"), *[integral_code(F.col(c)).cast("double").alias(c) for c in RISK_FEATURES])
    scored = model.transform(coded.dropna(subset=RISK_FEATURES).dropDuplicates(["id"]))
    counts = scored.groupBy("day", "predicted_label").agg(F.count(F.lit(1)).alias("n_records"))

    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(paths.output)

    # A stream without any batch has an output, too.
    append(spark.createDataFrame([], "day date, predicted_label string, n_records long"), -1)
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint("daily-counts"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(append).start()


def daily_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``day, predicted_label, n_records`` as of the last batch."""
    written = spark.read.schema("day date, predicted_label string, n_records long, batch long").parquet(paths.output)
    return written.groupBy("day", "predicted_label").agg(F.max_by("n_records", "batch").alias("n_records"))


def run(spark: SparkSession, source_path: str, model_path: str, paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the stream and return the accumulated ``id, predicted_label``."""
    drain(*start(spark, source_path, model_path, paths, max_files_per_trigger))
    return spark.read.parquet(paths.output).select("id", "predicted_label")
