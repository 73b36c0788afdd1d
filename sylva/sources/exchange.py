"""Tables exchanged as CSV files with a header, without losing anything.

A null is an empty field and an empty text a quoted one, NaN is written as such, and text
keeps its spaces, quotes, commas and line breaks.  Columns are found by the names in the
header; every cell is read as text and then given the type it is declared to have, so
``01`` stays ``01`` where text is expected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Quotes within a quoted cell are doubled; backslashes mean nothing.
FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files, each with a header."""
    df.write.options(**FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from CSV files; others in the files are ignored.

    A missing column is an error that names it.  So are a cell that doesn't have its column's
    type, and files of one folder whose headers differ.
    """
    # Quoted empty cells come as a mark that no cell holds, so they differ from nulls.
    empty = uuid.uuid4().hex
    found = spark.read.options(**FORMAT, multiLine=True, enforceSchema=False, emptyValue=empty).csv(path)
    missing = [name for name in schema.names if name not in found.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    cells = {f.name: F.when(F.col(f"`{f.name}`") != empty, F.col(f"`{f.name}`")) for f in schema}
    return found.select(*[
        (F.when(F.col(f"`{f.name}`") == empty, F.lit("")).otherwise(cells[f.name]) if f.dataType == T.StringType() else cells[f.name].cast(f.dataType)).alias(f.name)
        for f in schema
    ])
