"""The line readers restated as DuckDB SQL over the raw line tables.

The LIBSVM, labelled-point and comma-separated line rules of
:mod:`sylva.sources.libsvm` and :mod:`sylva.sources.points` restated as
SQL, so parsing, validation and width checks can be compared with an
independent engine.  ``{table}`` placeholders are filled per file.
"""

from __future__ import annotations

from sylva.functions.numbers import INTEGER, NUMBER, NUMBER_RE
from sylva.sources import points

# DuckDB's patterns have no possessive repetition and don't need one.
DENSE_RE, SPARSE_RE, SPACED_RE = (
    pattern.replace("*+", "*") for pattern in (points.DENSE_RE, points.SPARSE_RE, points.SPACED_RE)
)

PAIR_RE = f"^{INTEGER}:{NUMBER}$"


def svm_status_sql(table: str, width_sql: str | None = None) -> str:
    """``value, status, toks, idx`` per line of ``table``."""
    too_wide = f"WHEN coalesce(list_max(idx), 0) > ({width_sql}) THEN 'too_wide'" if width_sql else ""
    return f"""
SELECT value, text, toks, idx,
  CASE WHEN text = '' THEN 'empty'
       WHEN starts_with(text, '#') THEN 'comment'
       WHEN NOT regexp_full_match(toks[1], '{NUMBER_RE}')
            OR len(list_filter(toks[2:], lambda x: NOT regexp_full_match(x, '{PAIR_RE}'))) > 0 THEN 'bad_number'
       WHEN len(list_filter(idx, lambda i: i IS NULL OR i < 1 OR i > 2147483647)) > 0 THEN 'bad_index'
       WHEN len(idx) > 1 AND len(list_filter(range(1, len(idx)), lambda k: idx[k + 1] <= idx[k])) > 0 THEN 'not_ascending'
       {too_wide}
       ELSE 'valid' END AS status
FROM (
  SELECT value, text, toks,
         list_transform(toks[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS BIGINT)) AS idx
  FROM (SELECT value, trim(value) AS text, string_split_regex(trim(value), ' +') AS toks FROM {table}))
"""


TRAIN_WIDTH_SQL = f"SELECT max(list_max(idx)) FROM ({svm_status_sql('svm_lines')}) WHERE status = 'valid'"


def svm_rows_sql(table: str, width_sql: str | None = None) -> str:
    """Parsed valid lines: ``label, size, indices, values`` (plus ``text``)."""
    size = f"({TRAIN_WIDTH_SQL})"
    return f"""
SELECT toks[1]::DOUBLE AS label, {size}::INTEGER AS size,
       list_transform(toks[2:], lambda x: split_part(x, ':', 1)::INTEGER - 1) AS indices,
       list_transform(toks[2:], lambda x: split_part(x, ':', 2)::DOUBLE) AS "values",
       text
FROM ({svm_status_sql(table, width_sql)}) WHERE status = 'valid'
"""


PARSE_SVM_LINES_SQL = f"SELECT label, size, indices, \"values\" FROM ({svm_rows_sql('svm_lines')})"

PARSE_SVM_TEST_FIXED_WIDTH_SQL = (
    f"SELECT label, size, indices, \"values\" FROM ({svm_rows_sql('svm_test_lines', TRAIN_WIDTH_SQL)})"
)

VALIDATE_SVM_LINES_SQL = f"""
SELECT 'svm_lines' AS file, status, count(*)::BIGINT AS n_lines FROM ({svm_status_sql('svm_lines')}) GROUP BY status
UNION ALL
SELECT 'svm_test_lines', status, count(*)::BIGINT FROM ({svm_status_sql('svm_test_lines', TRAIN_WIDTH_SQL)}) GROUP BY status
"""

STREAM_VALIDATE_SVM_LINES_SQL = f"""
SELECT status, count(*)::BIGINT AS n_lines FROM ({svm_status_sql('svm_lines')}) GROUP BY status
"""

SVM_HOLDOUT_SPLIT_SQL = f"""
SELECT CASE WHEN (('0x' || substr(md5('12345:' || text), 1, 8))::BIGINT % 10000) < 2000 THEN 'test' ELSE 'train' END
         AS split, label
FROM ({svm_rows_sql('svm_lines')})
"""

INDEX_SVM_LABELS_SQL = f"""
WITH counts AS (SELECT label, label::VARCHAR AS label_text, count(*)::BIGINT AS n_rows
                FROM ({svm_rows_sql('svm_lines')}) GROUP BY label)
SELECT label, label_text, n_rows,
       (row_number() OVER (ORDER BY n_rows DESC, label_text ASC) - 1)::INTEGER AS label_index
FROM counts
"""

INDEX_SVM_SLOTS_SQL = f"""
WITH rows AS ({svm_rows_sql('svm_lines')}),
n AS (SELECT count(*) AS n, max(size) AS w FROM rows),
listed AS (SELECT unnest(indices) AS slot, unnest("values") AS value FROM rows),
per_slot AS (SELECT slot, count(*) AS k FROM listed GROUP BY slot),
slots AS (SELECT unnest(range(0, (SELECT w FROM n)::BIGINT))::INTEGER AS slot),
zeros AS (SELECT slots.slot, 0.0::DOUBLE AS value FROM slots LEFT JOIN per_slot USING (slot)
          WHERE coalesce(k, 0) < (SELECT n FROM n)),
pairs AS (SELECT DISTINCT slot, value FROM (SELECT slot, value FROM listed UNION ALL SELECT slot, value FROM zeros)),
agg AS (SELECT slot, count(*)::BIGINT AS n_distinct, list(value ORDER BY value <> 0, value) AS cats
        FROM pairs GROUP BY slot)
SELECT slots.slot, coalesce(n_distinct, 0)::BIGINT AS n_distinct, coalesce(n_distinct, 0) <= 10 AS is_categorical,
       CASE WHEN coalesce(n_distinct, 0) <= 10 THEN cats END AS categories
FROM slots LEFT JOIN agg USING (slot)
"""


def dense_rows_sql(table: str) -> str:
    """Accepted labelled-point lines: ``label, features, text``."""
    return f"""
WITH t AS (SELECT trim(value) AS text FROM {table}),
f AS (
  SELECT text,
    CASE WHEN regexp_full_match(text, '{DENSE_RE}') THEN 'dense'
         WHEN regexp_full_match(text, '{SPARSE_RE}') THEN 'sparse'
         WHEN regexp_full_match(text, '{SPACED_RE}') THEN 'spaced' ELSE 'invalid' END AS form
  FROM t),
sp AS (
  SELECT text, form,
    TRY_CAST(regexp_extract(text, '{SPARSE_RE}', 2) AS INTEGER) AS n,
    CASE WHEN regexp_extract(text, '{SPARSE_RE}', 3) = '' THEN []::INTEGER[]
         ELSE list_transform(string_split(regexp_extract(text, '{SPARSE_RE}', 3), ','), lambda x: TRY_CAST(x AS INTEGER)) END AS idx,
    CASE WHEN regexp_extract(text, '{SPARSE_RE}', 4) = '' THEN []::DOUBLE[]
         ELSE list_transform(string_split(regexp_extract(text, '{SPARSE_RE}', 4), ','), lambda x: x::DOUBLE) END AS vals
  FROM f),
ok AS (
  SELECT * FROM sp
  WHERE form IN ('dense', 'spaced')
     OR (form = 'sparse' AND n IS NOT NULL AND len(idx) = len(vals)
         AND len(list_filter(idx, lambda i: i IS NULL OR i >= n)) = 0
         AND (len(idx) <= 1 OR len(list_filter(range(1, len(idx)), lambda k: idx[k + 1] <= idx[k])) = 0)))
SELECT
  CASE form WHEN 'dense' THEN regexp_extract(text, '{DENSE_RE}', 1)
            WHEN 'sparse' THEN regexp_extract(text, '{SPARSE_RE}', 1)
            ELSE regexp_extract(text, '{SPACED_RE}', 1) END::DOUBLE AS label,
  CASE form
    WHEN 'dense' THEN CASE WHEN regexp_extract(text, '{DENSE_RE}', 2) = '' THEN []::DOUBLE[]
                      ELSE list_transform(string_split(regexp_extract(text, '{DENSE_RE}', 2), ','), lambda x: x::DOUBLE) END
    WHEN 'sparse' THEN list_transform(range(0, n), lambda i: coalesce(vals[list_position(idx, i::INTEGER)], 0.0))
    ELSE list_transform(string_split_regex(regexp_extract(text, '{SPACED_RE}', 2), ' +'), lambda x: x::DOUBLE) END AS features,
  text
FROM ok
"""


PARSE_DENSE_LINES_SQL = f"SELECT label, features FROM ({dense_rows_sql('dense_lines')})"

SVM_FEATURE_WIDTH_SQL = f"""
SELECT 'svm_lines' AS file, count(*)::BIGINT AS n_rows, min(coalesce(list_max(idx), 0))::INTEGER AS min_width,
       max(coalesce(list_max(idx), 0))::INTEGER AS max_width
FROM ({svm_status_sql('svm_lines')}) WHERE status = 'valid'
UNION ALL
SELECT 'svm_test_lines', count(*)::BIGINT, min(coalesce(list_max(idx), 0))::INTEGER, max(coalesce(list_max(idx), 0))::INTEGER
FROM ({svm_status_sql('svm_test_lines')}) WHERE status = 'valid'
UNION ALL
SELECT 'dense_lines', count(*)::BIGINT, min(len(features))::INTEGER, max(len(features))::INTEGER
FROM ({dense_rows_sql('dense_lines')})
"""


def delimited_sql(table: str, n_fields: int | None, keyed: bool = False) -> str:
    """``value, fields, status`` per comma-separated line of ``table``."""
    if keyed:
        bad = (
            f"NOT regexp_full_match(fields[1], '^{INTEGER}$') OR TRY_CAST(fields[1] AS BIGINT) IS NULL "
            f"OR (len(fields) > 1 AND len(list_filter(fields[2:], lambda x: NOT regexp_full_match(x, '{NUMBER_RE}'))) > 0)"
        )
        header = "WHEN fields[1] = 'id' THEN 'header'"
    else:
        bad = f"len(list_filter(fields, lambda x: NOT regexp_full_match(x, '{NUMBER_RE}'))) > 0"
        header = ""
    width = f"WHEN len(fields) <> {n_fields} THEN 'wrong_width'" if n_fields else ""
    return f"""
SELECT value, fields,
  CASE WHEN trim(value) = '' THEN 'empty' {header}
       WHEN {bad} THEN 'bad_number' {width}
       ELSE 'valid' END AS status
FROM (
  SELECT value,
         CASE WHEN len(raw) > 1 AND raw[-1] = '' THEN raw[1:len(raw) - 1] ELSE raw END AS fields
  FROM (SELECT value, list_transform(string_split(value, ','), lambda f: trim(f)) AS raw FROM {table}))
"""


PARSE_BINARY_LINES_SQL = f"""
SELECT fields[1]::DOUBLE AS label, list_transform(fields[2:], lambda x: x::DOUBLE) AS features
FROM ({delimited_sql('binary_lines', None)}) WHERE status = 'valid'
"""

PARSE_LABEL_LAST_LINES_SQL = f"""
SELECT fields[-1]::DOUBLE AS label, list_transform(fields[1:len(fields) - 1], lambda x: x::DOUBLE) AS features
FROM ({delimited_sql('point_lines', 7)}) WHERE status = 'valid'
"""

PARSE_KEYED_LINES_SQL = f"""
SELECT fields[1]::BIGINT AS id, list_transform(fields[2:], lambda x: x::DOUBLE) AS features
FROM ({delimited_sql('keyed_lines', 7, keyed=True)}) WHERE status = 'valid'
"""

VALIDATE_POINT_LINES_SQL = f"""
SELECT 'point_lines' AS file, status, count(*)::BIGINT AS n_lines FROM ({delimited_sql('point_lines', 7)}) GROUP BY status
UNION ALL
SELECT 'keyed_lines', status, count(*)::BIGINT FROM ({delimited_sql('keyed_lines', 7, keyed=True)}) GROUP BY status
UNION ALL
SELECT 'binary_lines', status, count(*)::BIGINT FROM ({delimited_sql('binary_lines', 4)}) GROUP BY status
"""

SVM_REJECTED_LINES_SQL = f"""
SELECT 'svm_lines' AS file, status, value FROM ({svm_status_sql('svm_lines')}) WHERE status <> 'valid'
UNION ALL
SELECT 'svm_test_lines', status, value FROM ({svm_status_sql('svm_test_lines', TRAIN_WIDTH_SQL)}) WHERE status <> 'valid'
"""
