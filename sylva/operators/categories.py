"""Category dictionaries: level counts, indices, cardinality.

Levels of many string columns are counted in one pass by unpivoting the
columns into ``(column_name, level)`` pairs and aggregating.  Partial
aggregation runs before the shuffle, so a level that covers a large share
of rows (a hot key) costs one row per partition, not one per input row.

The dictionary orders a column's levels by descending count, ties by
ascending level (byte order), from index 0, the same order Spark's
``StringIndexer`` uses with ``frequencyDesc``.  Levels compare exactly:
``'B'``, ``'b'`` and ``'B '`` are three levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.operators.ranking import ranked

# Columns unpivoted per scan.  Spark generates code and reads Parquet in
# vectorized batches only for at most ``spark.sql.codegen.maxFields`` (100
# by default) columns, so wide tables are unpivoted in slices: the slices
# together read each column once, and every slice stays on the fast path.
UNPIVOT_SLICE = 50


def level_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, level`` pairs of every row and column, nulls dropped."""
    slices = [columns[i : i + UNPIVOT_SLICE] for i in range(0, len(columns), UNPIVOT_SLICE)]
    parts = [
        df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column_name", "level")
        for cols in slices
    ]
    return reduce(DataFrame.unionByName, parts).filter(F.col("level").isNotNull())


def level_counts(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """``column_name, level, n_rows`` over the bag union of ``frames``."""
    pairs = reduce(DataFrame.unionByName, [level_pairs(f, columns) for f in frames])
    return pairs.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n_rows"))


def rank_levels(counts: DataFrame, key: str = "column_name") -> DataFrame:
    """Add ``level_index``: 0 for the most frequent level, ties by level."""
    return ranked(counts, [key], [F.col("n_rows").desc(), F.col("level").asc()], "level_index")


def dictionary(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """``column_name, level, n_rows, level_index`` for every column."""
    return rank_levels(level_counts(frames, columns)).select(
        "column_name", "level", F.col("n_rows").cast("bigint").alias("n_rows"), "level_index"
    )


def cardinality(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """``column_name, n_levels``: exact distinct non-null levels per column."""
    counted = level_counts(frames, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_levels")
    )
    names = frames[0].sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(F.broadcast(counted), "column_name", "left").select(
        "column_name", F.coalesce(F.col("n_levels"), F.lit(0)).cast("bigint").alias("n_levels")
    )


def approx_cardinality(frames: list[DataFrame], columns: list[str], rsd: float = 0.01) -> DataFrame:
    """``column_name, n_levels_estimate`` from HyperLogLog++ sketches.

    One scan; each partition keeps one sketch per column and only the
    sketches are shuffled, never the levels themselves.
    """
    pairs = reduce(DataFrame.unionByName, [level_pairs(f, columns) for f in frames])
    est = pairs.groupBy("column_name").agg(
        F.approx_count_distinct("level", rsd).cast("double").alias("n_levels_estimate")
    )
    names = frames[0].sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(F.broadcast(est), "column_name", "left").select(
        "column_name", F.coalesce(F.col("n_levels_estimate"), F.lit(0.0)).alias("n_levels_estimate")
    )


def unseen_levels(
    new: DataFrame, known: DataFrame, columns: list[str]
) -> DataFrame:
    """Levels of ``new`` that never occur in the same column of ``known``.

    Returns ``column_name, level, n_test_rows`` (rows of ``new`` carrying the
    level).  Both sides are aggregated before the anti join, so only
    distinct levels are shuffled.
    """
    new_counts = level_counts([new], columns)
    known_levels = level_pairs(known, columns).distinct()
    return new_counts.join(known_levels, ["column_name", "level"], "left_anti").select(
        "column_name", "level", F.col("n_rows").cast("bigint").alias("n_test_rows")
    )


def fit_indexer(
    frames: list[DataFrame],
    columns: list[str],
    output_prefix: str = "idx_",
    handle_invalid: str = "error",
) -> tuple[PipelineModel, dict[str, list[str]]]:
    """``StringIndexer`` models fitted on the bag union of ``frames``.

    Levels are ordered by descending frequency, ties by ascending level,
    nulls ignored: the order of :func:`dictionary`.  Spark counts levels
    with a partial aggregate per partition and keeps only the level lists
    on the driver.  Columns are fitted in slices of
    ``UNPIVOT_SLICE`` so each fit scans few enough columns for vectorized
    reads.  Returns one ``PipelineModel`` (one multi-column indexer per
    slice) and the ordered levels per column.
    """
    stages, levels = [], {}
    for i in range(0, len(columns), UNPIVOT_SLICE):
        cols = columns[i : i + UNPIVOT_SLICE]
        union = reduce(DataFrame.unionByName, [f.select(*cols) for f in frames])
        model = StringIndexer(
            inputCols=cols,
            outputCols=[f"{output_prefix}{c}" for c in cols],
            stringOrderType="frequencyDesc",
            handleInvalid=handle_invalid,
        ).fit(union)
        stages.append(model)
        levels.update({c: list(labels) for c, labels in zip(cols, model.labelsArray)})
    return PipelineModel(stages=stages), levels


def with_feature_array(rows: DataFrame, features: list[str], levels: dict[str, list[str]]) -> DataFrame:
    """Replace the columns ``features`` by one array of numbers, ``features``.

    Columns with ``levels`` give the index of their level there, the others their value.  A level
    that is missing there is an error.  Many rows are indexed at a time, which is faster than a
    function call for each cell.
    """
    known = {c: {level: float(i) for i, level in enumerate(own)} for c, own in levels.items()}
    texts, numbers = ([c for c in features if (c in known) == wanted] for wanted in (True, False))
    text_places, number_places = ([features.index(c) for c in own] for own in (texts, numbers))
    others = [c for c in rows.columns if c not in features]

    # Workers get this function with what it uses, so they need not have this library.
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, text_cells, number_cells = batch.columns
            values = np.empty((batch.num_rows, len(features)))
            values[:, number_places] = number_cells.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(numbers))
            cells = text_cells.flatten().dictionary_encode("encode")
            found, codes = cells.dictionary.to_pylist(), cells.indices.to_numpy().reshape(batch.num_rows, len(texts))
            index = np.empty(len(found))
            for i, (place, c) in enumerate(zip(text_places, texts, strict=True)):
                for code in np.flatnonzero(np.bincount(codes[:, i])):
                    index[code] = known[c][found[code]]
                values[:, place] = index[codes[:, i]]
            starts = np.arange(batch.num_rows + 1, dtype=np.int32) * np.int32(len(features))
            yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(starts, values.reshape(-1))], [*others, "features"])

    schema = rows.select(*others).schema.add("features", T.ArrayType(T.DoubleType()))
    # All texts of a batch lie in one array, so each level is looked up once for many cells.
    cells = F.array(*texts).cast("array<string>").alias("texts"), F.array(*numbers).cast("array<double>").alias("numbers")
    return rows.select(*others, *cells).mapInArrow(indexed, schema)
