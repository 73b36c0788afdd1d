"""The claims reports restated as DuckDB SQL over the raw tables.

Each constant states, in plain SQL over views named like the tables, what
the matching query in :mod:`sylva.plans.claims` returns; the tests run
both and compare.  Statements that touch every column are generated from
the column-naming rule rather than written out by hand.
"""

from __future__ import annotations

from sylva.sources.tables import CLAIM_CATEGORICAL, CLAIM_CONTINUOUS, CLAIM_DROPPED


def _bucket(key: str, salt: str) -> str:
    return f"(('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT % 10000)"


def _nan(column: str) -> str:
    # Read as text: DuckDB folds isnan() to false from Parquet statistics
    # that do not record NaN.
    return f"lower(CAST({column} AS VARCHAR)) IN ('nan', '-nan')"


def _incomplete(with_loss: bool) -> str:
    terms = ["id IS NULL"] + [f"{c} IS NULL" for c in CLAIM_CATEGORICAL]
    conts = CLAIM_CONTINUOUS + (["loss"] if with_loss else [])
    terms += [f"({c} IS NULL OR {_nan(c)})" for c in conts]
    return "(" + " OR ".join(terms) + ")"


TRAIN_INCOMPLETE = _incomplete(True)
TEST_INCOMPLETE = _incomplete(False)
SPLIT_BUCKET = _bucket("id", "12345")

CLAIM_NULL_REPORT_SQL = f"""
SELECT 'claim_train' AS table_name, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE {TRAIN_INCOMPLETE})::BIGINT AS n_incomplete,
       count(*) FILTER (WHERE {TRAIN_INCOMPLETE}) > 0 AS has_missing
FROM claim_train
UNION ALL
SELECT 'claim_test', count(*)::BIGINT,
       count(*) FILTER (WHERE {TEST_INCOMPLETE})::BIGINT,
       count(*) FILTER (WHERE {TEST_INCOMPLETE}) > 0
FROM claim_test
"""


def _null_columns() -> str:
    parts = []
    for table, with_loss in (("claim_train", True), ("claim_test", False)):
        cols = ["id"] + CLAIM_CATEGORICAL + CLAIM_CONTINUOUS + (["loss"] if with_loss else [])
        for c in cols:
            nan = f"count(*) FILTER (WHERE {_nan(c)})" if c in CLAIM_CONTINUOUS or c == "loss" else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, ({nan})::BIGINT AS n_nan FROM {table}"
            )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE n_null > 0 OR n_nan > 0"


CLAIM_NULL_COLUMNS_SQL = _null_columns()

DROP_INCOMPLETE_CLAIMS_SQL = f"SELECT id, loss FROM claim_train WHERE NOT {TRAIN_INCOMPLETE}"


def _level_pairs(tables: tuple[str, ...]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM {t} WHERE {c} IS NOT NULL"
        for t in tables
        for c in CLAIM_CATEGORICAL
    ]
    return "\nUNION ALL\n".join(parts)


LEVEL_PAIRS = _level_pairs(("claim_train", "claim_test"))

CLAIM_CATEGORY_CARDINALITY_SQL = f"""
WITH pairs AS ({LEVEL_PAIRS}),
names AS (SELECT unnest([{", ".join(f"'{c}'" for c in CLAIM_CATEGORICAL)}]) AS column_name),
counts AS (SELECT column_name, count(DISTINCT level)::BIGINT AS n_levels FROM pairs GROUP BY column_name)
SELECT names.column_name, coalesce(n_levels, 0)::BIGINT AS n_levels,
       coalesce(n_levels, 0) > 32 AS over_bins,
       names.column_name IN ({", ".join(f"'{c}'" for c in CLAIM_DROPPED)}) AS listed
FROM names LEFT JOIN counts USING (column_name)
"""

CLAIM_CATEGORY_DICTIONARY_SQL = f"""
WITH pairs AS ({LEVEL_PAIRS}),
counts AS (SELECT column_name, level, count(*)::BIGINT AS n_rows FROM pairs GROUP BY column_name, level)
SELECT column_name, level, n_rows,
       (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, level ASC) - 1)::INTEGER AS level_index
FROM counts
"""

EXTEND_CLAIM_DICTIONARIES_SQL = f"""
WITH pairs AS (
    SELECT *, 1 AS delivery FROM ({_level_pairs(("claim_train",))})
    UNION ALL SELECT *, 2 FROM ({_level_pairs(("claim_test",))})
),
counts AS (
    SELECT column_name, level, min(delivery)::INTEGER AS delivery, count(*)::BIGINT AS n_rows,
           count(*) FILTER (delivery = 1) AS n_first
    FROM pairs GROUP BY column_name, level
)
SELECT column_name, level,
       (row_number() OVER (
           PARTITION BY column_name ORDER BY delivery, if(delivery = 1, n_first, n_rows) DESC, level
       ) - 1)::INTEGER AS level_index,
       delivery, n_rows
FROM counts
"""

CLAIM_FEATURE_COLUMNS_SQL = f"""
SELECT (row_number() OVER (ORDER BY column_index) - 1)::INTEGER AS position,
       column_name AS source_column,
       CASE WHEN starts_with(column_name, 'cat') THEN 'idx_' || column_name ELSE column_name END AS feature,
       starts_with(column_name, 'cat') AS is_categorical
FROM duckdb_columns()
WHERE table_name = 'claim_train'
  AND column_name NOT IN ('id', 'loss', {", ".join(f"'{c}'" for c in CLAIM_DROPPED)})
"""

SAMPLE_CLAIMS_SQL = f"SELECT id, loss FROM claim_train WHERE {_bucket('id', 'sample:12345')} < 1000"

SPLIT_CLAIMS_SQL = f"""
SELECT id, CASE WHEN {SPLIT_BUCKET} < 7500 THEN 'train' ELSE 'validation' END AS split FROM claim_train
"""

CLAIM_SPLIT_COUNTS_SQL = f"""
WITH tagged AS (
  SELECT CASE WHEN {SPLIT_BUCKET} < 7500 THEN 'train' ELSE 'validation' END AS split,
         NOT {TRAIN_INCOMPLETE} AS complete FROM claim_train
  UNION ALL
  SELECT 'test', NOT {TEST_INCOMPLETE} FROM claim_test)
SELECT split, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE complete)::BIGINT AS n_kept,
       (count(*) - count(*) FILTER (WHERE complete))::BIGINT AS n_dropped
FROM tagged GROUP BY split
"""

CLAIM_DUPLICATES_SQL = """
SELECT 'claim_train' AS table_name, id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       count(*) > 1 AS conflicting
FROM (SELECT * , count(*) AS c FROM claim_train GROUP BY ALL) GROUP BY id HAVING sum(c) > 1
UNION ALL
SELECT 'claim_test', id, sum(c)::BIGINT, count(*)::BIGINT, count(*) > 1
FROM (SELECT * , count(*) AS c FROM claim_test GROUP BY ALL) GROUP BY id HAVING sum(c) > 1
"""

CLAIM_TEST_UNSEEN_CATEGORIES_SQL = f"""
WITH test_pairs AS ({_level_pairs(("claim_test",))}),
train_pairs AS ({_level_pairs(("claim_train",))})
SELECT column_name, level, count(*)::BIGINT AS n_test_rows
FROM test_pairs
WHERE (column_name, level) NOT IN (SELECT DISTINCT column_name, level FROM train_pairs)
GROUP BY column_name, level
"""

PREVIEW_CLAIMS_SQL = (
    "SELECT id, cat1, cont1, loss FROM claim_train ORDER BY id ASC, loss ASC NULLS FIRST, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in CLAIM_CATEGORICAL + CLAIM_CONTINUOUS)
    + " LIMIT 20"
)


def _prepare() -> str:
    kept = [c for c in CLAIM_CATEGORICAL if c not in CLAIM_DROPPED]
    unpivot_cols = ", ".join(kept)
    positions = ", ".join(f"('{c}', {i})" for i, c in enumerate(kept))
    conts = ", ".join(f"{c}::DOUBLE" for c in CLAIM_CONTINUOUS)
    return f"""
WITH pairs AS ({LEVEL_PAIRS}),
counts AS (SELECT column_name, level, count(*) AS n FROM pairs GROUP BY column_name, level),
dict AS (SELECT column_name, level,
                row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level ASC) - 1 AS level_index
         FROM counts),
rows AS (
  SELECT id, CASE WHEN {SPLIT_BUCKET} < 7500 THEN 'train' ELSE 'validation' END AS split,
         loss::DOUBLE AS label, {", ".join(kept)}, {", ".join(CLAIM_CONTINUOUS)}
  FROM claim_train WHERE NOT {TRAIN_INCOMPLETE}
  UNION ALL
  SELECT id, 'test', NULL::DOUBLE, {", ".join(kept)}, {", ".join(CLAIM_CONTINUOUS)}
  FROM claim_test WHERE NOT {TEST_INCOMPLETE}),
numbered AS (SELECT row_number() OVER () AS rid, * FROM rows),
pos(column_name, position) AS (VALUES {positions}),
long AS (UNPIVOT (SELECT rid, {unpivot_cols} FROM numbered) ON {unpivot_cols} INTO NAME column_name VALUE level),
coded AS (
  SELECT rid, list(level_index::DOUBLE ORDER BY pos.position) AS idx
  FROM long JOIN dict USING (column_name, level) JOIN pos USING (column_name)
  GROUP BY rid)
SELECT id, split, label, list_concat(idx, [{conts}]) AS features
FROM numbered JOIN coded USING (rid)
"""


PREPARE_CLAIMS_SQL = _prepare()

STREAM_PREPARE_CLAIM_TEST_SQL = f"SELECT id, features FROM ({PREPARE_CLAIMS_SQL}) WHERE split = 'test'"

CLAIMS_LEVEL_DRIFT_SQL = f"""
WITH tr AS ({_level_pairs(("claim_train",))}),
te AS ({_level_pairs(("claim_test",))}),
c AS (SELECT 'claim_train' AS t, column_name, level, count(*) AS n FROM tr GROUP BY ALL
      UNION ALL SELECT 'claim_test', column_name, level, count(*) FROM te GROUP BY ALL),
s AS (SELECT t, column_name, level, n / sum(n) OVER (PARTITION BY t, column_name) AS share FROM c)
SELECT column_name, level,
       coalesce(max(share) FILTER (WHERE t = 'claim_train'), 0.0) AS train_share,
       coalesce(max(share) FILTER (WHERE t = 'claim_test'), 0.0) AS test_share,
       coalesce(max(share) FILTER (WHERE t = 'claim_test'), 0.0)
         - coalesce(max(share) FILTER (WHERE t = 'claim_train'), 0.0) AS share_diff
FROM s GROUP BY column_name, level
"""
