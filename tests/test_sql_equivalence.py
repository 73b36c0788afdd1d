"""Every query with an exact answer matches its SQL restatement in DuckDB.

Run at sf0.01 and on the small table set with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from compare import assert_same, data_root, duck
from sylva.plans import claims, claims_sql, dense, points, risk, risk_sql, svm
from sylva.sources import lines_sql

CASES = [
    ("claim_null_report", claims.null_report, claims_sql.CLAIM_NULL_REPORT_SQL),
    ("claim_null_columns", claims.null_columns, claims_sql.CLAIM_NULL_COLUMNS_SQL),
    ("drop_incomplete", claims.complete_training_claims, claims_sql.DROP_INCOMPLETE_CLAIMS_SQL),
    ("cardinality", claims.category_cardinality, claims_sql.CLAIM_CATEGORY_CARDINALITY_SQL),
    ("dictionary", claims.category_dictionary, claims_sql.CLAIM_CATEGORY_DICTIONARY_SQL),
    ("extended_dictionaries", claims.extended_dictionaries, claims_sql.EXTEND_CLAIM_DICTIONARIES_SQL),
    ("feature_columns", claims.claim_features, claims_sql.CLAIM_FEATURE_COLUMNS_SQL),
    ("sample_claims", claims.sample_training_claims, claims_sql.SAMPLE_CLAIMS_SQL),
    ("split_claims", claims.split_training_claims, claims_sql.SPLIT_CLAIMS_SQL),
    ("split_counts", claims.claim_split_counts, claims_sql.CLAIM_SPLIT_COUNTS_SQL),
    ("duplicates", claims.repeated_claims, claims_sql.CLAIM_DUPLICATES_SQL),
    ("unseen", claims.unseen_test_levels, claims_sql.CLAIM_TEST_UNSEEN_CATEGORIES_SQL),
    ("preview", claims.preview, claims_sql.PREVIEW_CLAIMS_SQL),
    ("prepare", claims.prepared_rows, claims_sql.PREPARE_CLAIMS_SQL),
    ("clean_risk", risk.risk_rows, risk_sql.CLEAN_RISK_ROWS_SQL),
    ("tokens", risk.risk_tokens, risk_sql.RISK_ROW_TOKENS_SQL),
    ("encode_risk", risk.risk_libsvm, risk_sql.ENCODE_RISK_LIBSVM_SQL),
    ("encode_preview", risk.preview_libsvm, risk_sql.ENCODE_PREVIEW_LIBSVM_SQL),
    ("roundtrip", risk.libsvm_roundtrip, risk_sql.LIBSVM_ROUNDTRIP_SQL),
    ("risk_labels", risk.risk_labels, risk_sql.INDEX_RISK_LABELS_SQL),
    ("risk_slots", risk.risk_slots, risk_sql.INDEX_RISK_FEATURES_SQL),
    ("risk_classes", risk.risk_classes, risk_sql.RISK_CLASS_COUNT_SQL),
    ("risk_quarantine", risk.quarantined_records, risk_sql.RISK_QUARANTINE_SQL),
    ("level_drift", claims.level_drift, claims_sql.CLAIMS_LEVEL_DRIFT_SQL),
    ("parse_svm", svm.training_rows, lines_sql.PARSE_SVM_LINES_SQL),
    ("parse_svm_test", svm.test_rows, lines_sql.PARSE_SVM_TEST_FIXED_WIDTH_SQL),
    ("svm_status", svm.line_statuses, lines_sql.VALIDATE_SVM_LINES_SQL),
    ("svm_rejected", svm.rejected_lines, lines_sql.SVM_REJECTED_LINES_SQL),
    ("svm_holdout", svm.holdout, lines_sql.SVM_HOLDOUT_SPLIT_SQL),
    ("svm_labels", svm.label_index, lines_sql.INDEX_SVM_LABELS_SQL),
    ("svm_slots", svm.slot_index, lines_sql.INDEX_SVM_SLOTS_SQL),
    ("widths", svm.feature_width, lines_sql.SVM_FEATURE_WIDTH_SQL),
    ("dense", dense.parsed_points, lines_sql.PARSE_DENSE_LINES_SQL),
    ("binary", points.binary_parsed, lines_sql.PARSE_BINARY_LINES_SQL),
    ("label_last", points.label_last_parsed, lines_sql.PARSE_LABEL_LAST_LINES_SQL),
    ("keyed", points.keyed_parsed, lines_sql.PARSE_KEYED_LINES_SQL),
    ("point_status", points.point_statuses, lines_sql.VALIDATE_POINT_LINES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, con, name, query, sql):
    assert_same(query(spark, data_dir), con, sql)


def test_streamed_statuses_match(spark, data_dir, con):
    assert_same(svm.streamed_statuses(spark, data_dir), con, lines_sql.STREAM_VALIDATE_SVM_LINES_SQL)


def test_streamed_claims_match(spark, data_dir, con):
    assert_same(claims.streamed_test_rows(spark, data_dir), con, claims_sql.STREAM_PREPARE_CLAIM_TEST_SQL)
