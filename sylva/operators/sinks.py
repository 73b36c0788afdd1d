"""Writers.  Every writer refuses an existing path unless asked to overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_text(df: DataFrame, path: str, overwrite: bool = False, partition_by: list[str] | None = None) -> None:
    """Write one string column as text lines (plus partition folders)."""
    writer = df.write.mode(_mode(overwrite))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_csv(df: DataFrame, path: str, header: bool = False, overwrite: bool = False) -> None:
    """Write flat columns as comma-separated part files, no header by default."""
    df.write.mode(_mode(overwrite)).csv(path, header=header)


def write_table(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a Parquet table."""
    df.write.mode(_mode(overwrite)).parquet(path)


def write_rejects(rejected: DataFrame, path: str, by: list[str] | None = None, overwrite: bool = False) -> None:
    """Write rejected rows to ``path`` and their number (for each ``by``) to ``<path>_counts``."""
    write_table(rejected, path, overwrite)
    written = rejected.sparkSession.read.schema(rejected.schema).parquet(path)
    write_table(written.groupBy(*(by or [])).agg(F.count(F.lit(1)).alias("n_rows")), f"{path}_counts", overwrite)
