"""Shared storage for models, checkpoints and job outputs.

Jobs that must survive executor loss write intermediate tables, models and
streaming checkpoints under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is read from the session; only a
local-mode session without one gets a private folder, so tests and laptops
work without setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``)
    because executors and the driver need to see the same files.  In local
    mode an unset folder is replaced by a fresh temporary one.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        path = tempfile.mkdtemp(prefix="sylva-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"

