"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "claim_train", "claim_test", "risk_train", "risk_preview", "svm_lines", "svm_test_lines",
    "dense_lines", "point_lines", "keyed_lines", "binary_lines",
]


def data_root() -> str:
    """The folder that holds the test tables, by scale."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == cols, (df.columns, cols)
    a, b = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
