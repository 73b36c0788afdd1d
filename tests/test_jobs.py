"""End-to-end jobs at sf0.01: the laws each result must satisfy."""

import pytest
from pyspark.sql import functions as F

from sylva.plans import claims, dense, points, risk, svm


def test_classify_risk_laws(spark, sf001):
    fit = risk.risk_fit(spark, sf001)
    pred = risk.predictions(fit)
    rows = pred.collect()
    assert rows and len({r.id for r in rows}) == len(rows)
    assert {r.predicted_label for r in rows} <= set(fit.labels)
    err = risk.error_report(fit).first()
    wrong = sum(r.label != r.predicted_label for r in rows)
    assert err.n_test == len(rows) and err.n_wrong == wrong
    majority = risk.label_index(fit).orderBy("label_index").first().label
    baseline = sum(r.label == majority for r in rows) / len(rows)
    assert err.accuracy >= baseline
    # equal features give equal predictions
    joined = fit.model.transform(fit.test).groupBy(*risk.RISK_FEATURES).agg(F.count_distinct("predicted_label").alias("n"))
    assert joined.filter("n > 1").count() == 0


def test_risk_rules_and_summary_agree(spark, sf001):
    rules = risk.risk_rules(spark, sf001).collect()
    summary = risk.risk_summary(spark, sf001).first()
    assert summary.n_nodes == len(rules) == 2 * summary.n_leaves - 1
    assert summary.depth == max(r.depth for r in rules) <= 5
    fit = risk.risk_fit(spark, sf001)
    assert sum(r.n_rows for r in rules if r.is_leaf) == fit.train.count()
    for r in rules:
        if not r.is_leaf:
            assert r.feature in risk.RISK_FEATURES and r.gain > 0
            assert r.condition.startswith(r.feature + " ")


def test_preview_scores_match_test_rows_with_equal_features(spark, sf001):
    fit = risk.risk_fit(spark, sf001)
    preview = risk.preview_predictions(spark, sf001)
    ids = [r.id for r in preview.collect()]
    assert len(ids) == len(set(ids))
    feats = risk.clean_preview(risk.read_table(spark, sf001, "risk_preview")).select(
        "id", *[F.col(c).cast("double").alias(c) for c in risk.RISK_FEATURES]
    )
    by_features = fit.model.transform(fit.test).select(*risk.RISK_FEATURES, F.col("predicted_label").alias("t")).distinct()
    mismatched = preview.join(feats, "id").join(by_features, risk.RISK_FEATURES).filter("t != predicted_label")
    assert mismatched.count() == 0


def test_claims_regression_laws(spark, sf001):
    table = {(r.split, r.metric): r.value for r in claims.loss_regression(spark, sf001).collect()}
    counts = {r.split: r.n_kept for r in claims.claim_split_counts(spark, sf001).collect()}
    assert table[("train", "rows")] == counts["train"]
    assert table[("validation", "rows")] == counts["validation"]
    prep = claims.prepared(spark, sf001)
    std = prep.rows.filter("split = 'train'").agg(F.stddev_pop("label")).first()[0]
    assert 0 <= table[("train", "rmse")] <= std
    scored = claims.predicted_losses(spark, sf001)
    distinct_rows = prep.rows.filter("split = 'test'").select("id", "features").distinct().count()
    assert scored.count() == distinct_rows
    lo, hi = prep.rows.filter("split = 'train'").agg(F.min("label"), F.max("label")).first()
    stats = scored.agg(F.min("predicted_loss"), F.max("predicted_loss"), F.count_distinct("predicted_loss")).first()
    # Spark derives a right child's label sum as parent minus left sibling,
    # so a leaf mean may differ from its labels in the last bits.
    eps = 1e-9 * max(abs(lo), abs(hi), 1.0)
    assert lo - eps <= stats[0] and stats[1] <= hi + eps and stats[2] <= 32


def test_claims_tree_rules_laws(spark, sf001):
    rules = claims.loss_tree_rules(spark, sf001).collect()
    features = set(claims.prepared(spark, sf001).features)
    for r in rules:
        kids = [k for k in rules if k.parent_id == r.node_id]
        if kids:
            assert sum(k.n_rows for k in kids) == r.n_rows
            mean = sum(k.prediction * k.n_rows for k in kids) / r.n_rows
            assert abs(mean - r.prediction) < 1e-6 * max(1.0, abs(r.prediction))
            assert r.feature in features and r.gain > 0


def test_export_lines_round_trip(spark, sf001, tmp_path):
    prep = claims.prepared(spark, sf001)
    out = str(tmp_path / "csv")
    claims.export_csv(prep, out)
    with pytest.raises(Exception):
        claims.export_csv(prep, out)
    back = spark.read.text(out)
    assert back.count() == prep.rows.count()
    first = back.filter("split = 'train'").first().value.split(",")
    assert len(first) == 127 and first[0].isdigit()


def test_svm_evaluation_laws(spark, sf001):
    table = {(r.split, r.metric): r.value for r in svm.evaluate(spark, sf001).collect()}
    assert 0 <= table[("test", "accuracy")] <= 1 and table[("all", "num_features")] == 120
    cmp = {(r.impurity, r.split): r.accuracy for r in svm.compare_impurities(spark, sf001).collect()}
    assert cmp[("gini", "train")] == table[("train", "accuracy")]
    assert cmp[("gini", "test")] == table[("test", "accuracy")]
    ck = {(r.split, r.metric): r.value for r in svm.evaluate_with_checkpoints(spark, sf001).collect()}
    assert ck == table


def test_tuning_grid_laws(spark, sf001):
    rows = svm.tune(spark, sf001, depths=(1, 3, 5), min_instances=(1, 200)).collect()
    table = {(r.max_depth, r.min_instances): r for r in rows}
    for (d, m), r in table.items():
        assert r.n_nodes <= 2 ** (d + 1) - 1
    assert table[(1, 1)].train_accuracy <= table[(3, 1)].train_accuracy <= table[(5, 1)].train_accuracy
    base = {(r.split, r.metric): r.value for r in svm.evaluate(spark, sf001).collect()}
    assert table[(5, 1)].train_accuracy == base[("train", "accuracy")]


def test_dense_regressor_laws(spark, sf001):
    table = {(r.split, r.metric): r.value for r in dense.evaluate_table(spark, sf001).collect()}
    assert table[("train", "rmse")] >= 0 and table[("test", "rmse")] >= 0
    assert table[("train", "rows")] + table[("test", "rows")] == dense.parsed_points(spark, sf001).count()


def test_points_model_roundtrip_and_confusion(spark, sf001):
    rt = points.model_roundtrip(spark, sf001).first()
    assert rt.n_differ == 0 and rt.n_scored == points.keyed_parsed(spark, sf001).count()
    fit = points.points_fit(spark, sf001)
    err = points.held_out_error(fit).first()
    conf = points.confusion_counts(spark, sf001).collect()
    assert sum(r.n_rows for r in conf) == err.n_test
    assert sum(r.n_rows for r in conf if r.label != r.prediction) == err.n_wrong
    assert points.misclassified_points(spark, sf001).count() == err.n_wrong
    scored = points.saved_model_scores(spark, sf001).collect()
    assert len({r.id for r in scored}) == len(scored)
    assert {r.prediction for r in scored} <= {float(i) for i in range(10)}
    with pytest.raises(Exception):
        points.fit_points(spark, points.read_table(spark, sf001, "point_lines"), fit.model_path)


def test_feature_importance_sums_to_one(spark, sf001):
    rows = claims.feature_importance(spark, sf001).collect()
    assert len(rows) == 125 and abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    used = {r.feature for r in claims.loss_tree_rules(spark, sf001).collect() if not r.is_leaf}
    assert {r.feature for r in rows if r.importance > 0} == used


def test_prepare_job_writes_its_outputs(spark, sf001, tmp_path):
    tr = claims.read_table(spark, sf001, "claim_train")
    te = claims.read_table(spark, sf001, "claim_test")
    out = str(tmp_path / "prep")
    prep = claims.prepare_job(spark, tr, te, out)
    counts = {r.split: r.n_kept for r in spark.read.parquet(out + "/split_counts").collect()}
    lines = spark.read.text(out + "/csv").groupBy("split").count().collect()
    assert {r.split: r["count"] for r in lines} == counts and sum(counts.values()) > 0
    assert spark.read.parquet(out + "/dictionary").count() == prep.dictionary.count()
    with pytest.raises(Exception):
        claims.prepare_job(spark, tr, te, out)


def test_risk_feature_importance(spark, sf001):
    rows = risk.feature_importance(spark, sf001).collect()
    assert [r.feature for r in rows] == risk.RISK_FEATURES
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    used = {r.feature for r in risk.risk_rules(spark, sf001).collect() if not r.is_leaf}
    assert {r.feature for r in rows if r.importance > 0} == used


def test_classify_risk_job_writes_outputs(spark, sf001, tmp_path):
    out = str(tmp_path / "risk")
    pred = risk.classify_risk_job(spark, sf001, out)
    assert spark.read.parquet(out + "/quarantine").count() == risk.quarantined_records(spark, sf001).count()
    err = spark.read.parquet(out + "/test_error").first()
    assert err.n_test == pred.count()
    assert spark.read.parquet(out + "/rules").count() == risk.risk_rules(spark, sf001).count()


def test_claims_reports_without_complete_rows(spark, odd_dir):
    # Every claim row of the odd tables has a missing cell.
    table = {(r.split, r.metric): r.value for r in claims.loss_regression(spark, odd_dir).collect()}
    assert table[("train", "rows")] == 0 and table[("train", "rmse")] is None
    assert claims.predicted_losses(spark, odd_dir).count() == 0
    assert claims.loss_tree_rules(spark, odd_dir).count() == 0
    assert claims.exported_lines(spark, odd_dir).count() == 0
