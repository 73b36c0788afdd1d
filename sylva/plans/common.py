"""Helpers shared by the jobs: fitted objects kept for as long as their tables stay the same."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_MEMO: dict[tuple, tuple[int | None, Any]] = {}


def tables_version(spark: SparkSession, data_dir: str) -> int | None:
    """A number that changes with the names, sizes and times of the files below ``data_dir``.

    Only the listing is read, not the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(data_dir)
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def memo(spark: SparkSession, key: tuple[str, str], build: Callable[[], Any]) -> Any:
    """Build what ``key``, a name and a folder of tables, stands for, once per application.

    Several reports read the same fitted model (its predictions, its error, its rules);
    fitting it once keeps them consistent.  It is built anew when a table has changed.
    """
    full = (spark.sparkContext.applicationId, *key)
    version = tables_version(spark, key[1])
    if full not in _MEMO or _MEMO[full][0] != version:
        _MEMO[full] = version, build()
    return _MEMO[full][1]
