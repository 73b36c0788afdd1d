"""Running streaming queries to completion and reading their sinks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass
class StreamPaths:
    """Output, quarantine and checkpoint folders of one streaming job."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def file_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def start_append(df: DataFrame, fmt: str, path: str, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append ``df`` to a file sink; ``available_now`` drains what is there and stops."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(path)


def drain(*queries: StreamingQuery) -> None:
    """Wait until every query has processed what is available and stopped."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
