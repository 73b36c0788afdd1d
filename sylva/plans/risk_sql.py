"""The risk-record reports restated as DuckDB SQL over the raw tables.

The cleaning rule (a cell is usable when its trimmed text is an integral
number) and the id hash split are restated in SQL so the Spark jobs of
:mod:`sylva.plans.risk` can be checked against an independent engine.
"""

from __future__ import annotations

from sylva.functions.numbers import NUMBER_RE


def _code(cell: str) -> str:
    v = f"TRY_CAST(trim({cell}) AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match(trim({cell}), '{NUMBER_RE}') AND {v} = floor({v}) "
        f"AND abs({v}) < 2147483648 THEN CAST({v} AS INTEGER) END"
    )


BUCKET = "(('0x' || substr(md5('12345:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 10000)"

CLEAN_RISK_ROWS_SQL = f"""
WITH one AS (SELECT DISTINCT id, cat_1, cat_2, cat_3, label FROM risk_train),
coded AS (SELECT id, {_code('cat_1')} AS cat_1, {_code('cat_2')} AS cat_2,
                 {_code('cat_3')} AS cat_3, {_code('label')} AS label FROM one)
SELECT *, (cat_1 IS NOT NULL AND cat_2 IS NOT NULL AND cat_3 IS NOT NULL AND label IS NOT NULL) AS usable
FROM coded
"""

USABLE = f"(SELECT * FROM ({CLEAN_RISK_ROWS_SQL}) WHERE usable)"

RISK_ROW_TOKENS_SQL = "SELECT id, [cat_1, cat_2, cat_3, label] AS tokens FROM risk_train"

ENCODE_RISK_LIBSVM_SQL = f"""
SELECT id, label::VARCHAR || ' 1:' || cat_1::VARCHAR || ' 2:' || cat_2::VARCHAR || ' 3:' || cat_3::VARCHAR AS line
FROM {USABLE}
"""

ENCODE_PREVIEW_LIBSVM_SQL = f"""
WITH one AS (SELECT DISTINCT id, cat_1, cat_2, cat_3 FROM risk_preview),
coded AS (SELECT id, {_code('cat_1')} AS c1, {_code('cat_2')} AS c2, {_code('cat_3')} AS c3 FROM one)
SELECT id, '0 1:' || c1::VARCHAR || ' 2:' || c2::VARCHAR || ' 3:' || c3::VARCHAR AS line
FROM coded WHERE c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL
"""

LIBSVM_ROUNDTRIP_SQL = f"""
SELECT count(*)::BIGINT AS n_rows, count(*)::BIGINT AS n_read, 0::BIGINT AS n_mismatch FROM {USABLE}
"""

INDEX_RISK_LABELS_SQL = f"""
WITH train AS (SELECT label::VARCHAR AS label FROM {USABLE} WHERE {BUCKET} < 7000),
counts AS (SELECT label, count(*)::BIGINT AS n_rows FROM train GROUP BY label)
SELECT label, n_rows, (row_number() OVER (ORDER BY n_rows DESC, label ASC) - 1)::INTEGER AS label_index
FROM counts
"""

INDEX_RISK_FEATURES_SQL = f"""
WITH u AS {USABLE},
pairs AS (
  SELECT DISTINCT 0 AS slot, cat_1::DOUBLE AS value FROM u
  UNION SELECT DISTINCT 1, cat_2::DOUBLE FROM u
  UNION SELECT DISTINCT 2, cat_3::DOUBLE FROM u),
sized AS (SELECT *, count(*) OVER (PARTITION BY slot) AS n FROM pairs)
SELECT slot::INTEGER AS slot, value, n <= 3 AS is_categorical,
       CASE WHEN n <= 3 THEN (row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1)::INTEGER END
         AS category_index
FROM sized
"""

RISK_CLASS_COUNT_SQL = f"""
WITH u AS (SELECT label::VARCHAR AS label, {BUCKET} < 7000 AS is_train FROM {USABLE})
SELECT (SELECT count(DISTINCT label) FROM u WHERE is_train)::INTEGER AS n_classes_fitted,
       (SELECT count(DISTINCT label) FROM u WHERE NOT is_train)::INTEGER AS n_classes_test
"""

RISK_QUARANTINE_SQL = f"""
WITH coded AS (SELECT id, {_code('cat_1')} AS c1, {_code('cat_2')} AS c2, {_code('cat_3')} AS c3,
                      {_code('label')} AS l FROM (SELECT DISTINCT id, cat_1, cat_2, cat_3, label FROM risk_train)),
flags AS (SELECT id, list_filter([CASE WHEN c1 IS NULL THEN 'cat_1' END, CASE WHEN c2 IS NULL THEN 'cat_2' END,
                                  CASE WHEN c3 IS NULL THEN 'cat_3' END, CASE WHEN l IS NULL THEN 'label' END],
                                 lambda x: x IS NOT NULL) AS bad_cells FROM coded)
SELECT id, bad_cells FROM flags WHERE len(bad_cells) > 0
"""
