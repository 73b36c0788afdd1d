"""Declared schemas of the input tables and a reader that applies them.

A renamed or retyped input column fails when the table is read, with an
error that names it, instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Categorical and continuous claim columns, named by number.
CLAIM_CATEGORICAL = [f"cat{i}" for i in range(1, 117)]
CLAIM_CONTINUOUS = [f"cont{i}" for i in range(1, 15)]
CLAIM_TARGET = "loss"

# Categorical columns the claims preparation drops: too many levels for
# the tree's bin limit.
CLAIM_DROPPED = ["cat109", "cat110", "cat112", "cat113", "cat116"]


def _claim_schema(with_loss: bool) -> T.StructType:
    fields = [T.StructField("id", T.LongType(), True)]
    fields += [T.StructField(c, T.StringType(), True) for c in CLAIM_CATEGORICAL]
    fields += [T.StructField(c, T.DoubleType(), True) for c in CLAIM_CONTINUOUS]
    if with_loss:
        fields.append(T.StructField(CLAIM_TARGET, T.DoubleType(), True))
    return T.StructType(fields)


CLAIM_TRAIN_SCHEMA = _claim_schema(True)
CLAIM_TEST_SCHEMA = _claim_schema(False)

RISK_FEATURES = ["cat_1", "cat_2", "cat_3"]
RISK_TRAIN_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RISK_FEATURES + ["label"]]
)
RISK_PREVIEW_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RISK_FEATURES]
    + [T.StructField("received_at", T.TimestampType(), True)]
)
LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

SCHEMAS = {
    "claim_train": CLAIM_TRAIN_SCHEMA,
    "claim_test": CLAIM_TEST_SCHEMA,
    "risk_train": RISK_TRAIN_SCHEMA,
    "risk_preview": RISK_PREVIEW_SCHEMA,
    "svm_lines": LINES_SCHEMA,
    "svm_test_lines": LINES_SCHEMA,
    "dense_lines": LINES_SCHEMA,
    "point_lines": LINES_SCHEMA,
    "keyed_lines": LINES_SCHEMA,
    "binary_lines": LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A path a file stream can watch for table ``name``.

    File streams list a folder or a glob; the bracket turns a single file
    into a one-file glob, and a folder of part files works unchanged.
    """
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of table ``name``; fail if one is missing or has another type."""
    delivered = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return delivered
    types = {f.name: f.dataType for f in delivered.schema}
    wrong = [
        f"{f.name} is {types[f.name].simpleString() if f.name in types else 'missing'}, not {f.dataType.simpleString()}"
        for f in schema
        if types.get(f.name) != f.dataType
    ]
    if wrong:
        raise ValueError(f"table {name}: {'; '.join(wrong)}")
    return delivered.select(*[F.col(f"`{c}`") for c in schema.names])
