"""Column rules and small table operators used by the preparation jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.operators.categories import cardinality


def project(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep ``columns`` in the given order."""
    return df.select(*columns)


def rename_target(df: DataFrame, target: str, label: str = "label") -> DataFrame:
    """Rename the target column to ``label``."""
    return df.withColumnRenamed(target, label)


def map_values(df: DataFrame, column: str, expr: Column) -> DataFrame:
    """Replace ``column`` by ``expr`` (for example ``F.col(column) * 2``)."""
    return df.withColumn(column, expr)


def select_features(
    df: DataFrame,
    cat_prefix: str = "cat",
    exclude: tuple[str, ...] = ("id", "label"),
    dropped: tuple[str, ...] = (),
) -> list[tuple[str, str, bool]]:
    """``(source, feature, is_categorical)`` in table order.

    Excluded and dropped columns are left out; categorical columns are
    recognised by prefix and their feature is named ``idx_<column>``.
    """
    out = []
    for c in df.columns:
        if c in exclude or c in dropped:
            continue
        is_cat = c.startswith(cat_prefix)
        out.append((c, f"idx_{c}" if is_cat else c, is_cat))
    return out


def high_cardinality(frames: list[DataFrame], columns: list[str], max_distinct: int) -> list[str]:
    """Columns with more than ``max_distinct`` levels over all ``frames``.

    One grouped aggregate over unpivoted levels; only the per-column counts
    reach the driver.
    """
    counts = cardinality(frames, columns).filter(F.col("n_levels") > max_distinct).collect()
    return sorted(r["column_name"] for r in counts)


def drop_high_cardinality(
    df: DataFrame, names: list[str] | None = None, frames: list[DataFrame] | None = None,
    columns: list[str] | None = None, max_distinct: int | None = None,
) -> DataFrame:
    """Drop the listed columns, or those measured above ``max_distinct`` levels."""
    drop = list(names or [])
    if max_distinct is not None:
        drop += high_cardinality(frames or [df], columns or [], max_distinct)
    return df.drop(*drop)


def union_all(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    """Bag union of ``columns`` of both tables; duplicates stay."""
    return a.select(*columns).unionByName(b.select(*columns))


def preview(df: DataFrame, n: int = 20, order_by: list[Column] | None = None) -> DataFrame:
    """First ``n`` rows; repeatable when ``order_by`` is given (a top-n, no full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def label_prediction_pairs(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``label, prediction`` of scored rows; both live on the same row, so no join."""
    return scored.select(F.col(label).alias("label"), F.col(prediction).alias("prediction"))


def row_tokens(df: DataFrame, columns: list[str], key: str | None = None) -> DataFrame:
    """Each row's cells as an array of strings, column by column (nulls kept)."""
    tokens = F.array(*[F.col(c).cast("string") for c in columns]).alias("tokens")
    return df.select(key, tokens) if key else df.select(tokens)
