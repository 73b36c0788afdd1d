"""Repeatable hash buckets.

A row's bucket depends only on its key, never on partitioning or row
order, so splits and samples are the same on any cluster and can be
replayed by other engines.  The bucket is the first 8 hex digits of
``md5(salt + ':' + key)`` read as an unsigned integer, modulo 10000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000
SPLIT_SALT = "12345"
SAMPLE_SALT = "sample:12345"


def md5_bucket(key: Column, salt: str = SPLIT_SALT) -> Column:
    """Bucket 0..9999 of ``key`` (cast to its decimal text) under ``salt``."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast(
        "int"
    )


def line_bucket(value: Column, salt: str = SPLIT_SALT) -> Column:
    """Bucket of a text line, taken on the trimmed text."""
    return md5_bucket(F.trim(value), salt)
