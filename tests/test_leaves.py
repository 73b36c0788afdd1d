"""What leads rows to their leaves, against an independent walk through the node table."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sylva.plans import claims, risk
from sylva.sources.tables import read_table


def holds(condition, row):
    """Whether ``name in (a,b)`` or ``name <= x``, or the same after ``not``, is true of ``row``."""
    if condition.startswith("not "):
        return not holds(condition[4:], row)
    if " in (" in condition:
        name, values = condition[:-1].split(" in (")
        return row[name] in {float(v) for v in values.split(",") if v}
    name, limit = condition.split(" <= ")
    return row[name] <= float(limit)


def walk(nodes, row):
    """The leaf that ``row`` reaches, with the conditions on its way."""
    kids, node, reasons = defaultdict(list), nodes[0], []
    for other in nodes.values():
        kids[other.parent_id].append(other)
    while not node.is_leaf:
        left, right = sorted(kids[node.node_id], key=lambda n: n.node_id)
        goes_left = holds(node.condition, row)
        reasons.append(node.condition if goes_left else f"not {node.condition}")
        node = left if goes_left else right
    return node, reasons


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return {n.node_id: n for n in risk.risk_rules(spark, sf001).collect()}


def test_explanations_follow_the_tree(spark, sf001, rules):
    codes = {r.id: r for r in risk.clean_preview(read_table(spark, sf001, "risk_preview")).collect()}
    found = risk.explained_preview(spark, sf001).collect()
    assert {(r.id, r.predicted_label) for r in found} == {tuple(r) for r in risk.preview_predictions(spark, sf001).collect()}
    assert len(found) == len(codes)
    for r in found:
        leaf, reasons = walk(rules, codes[r.id])
        assert (r.leaf_id, r.reasons, r.predicted_label) == (leaf.node_id, reasons, leaf.prediction)


def test_probabilities_are_shares_of_training_rows(spark, sf001, rules):
    fit = risk.risk_fit(spark, sf001)
    trained = defaultdict(Counter)
    for row in fit.train.collect():
        trained[walk(rules, row)[0].node_id][row.label_text] += 1
    held = {row.id: row for row in fit.test.collect()}
    found = risk.held_out_probabilities(spark, sf001).collect()
    assert {r.id for r in found} == set(held)
    bands = Counter((r.predicted_label, r.band) for r in found)
    for r in found:
        counts = trained[walk(rules, held[r.id])[0].node_id]
        assert r.classes == sorted(r.classes, key=int)
        assert r.probabilities == pytest.approx([counts[c] / counts.total() for c in r.classes])
        share = counts[r.predicted_label] / counts.total()
        assert r.band == min(int(share * 10), 9) and r.band_share == pytest.approx(bands[r.predicted_label, r.band] / len(found))


def test_leaf_errors_add_up(spark, sf001):
    found = claims.calibrated_leaves(spark, sf001).collect()
    total = {(r.split, r.metric): r.value for r in claims.loss_regression(spark, sf001).collect()}
    n = sum(r.n_rows for r in found)
    assert n == total["validation", "rows"] and len(found) <= 32
    squares = sum(r.n_rows * r.rmse**2 for r in found if r.n_rows)
    assert squares / n == pytest.approx(total["validation", "rmse"] ** 2)
    shown = {r.node_id: r.prediction for r in claims.loss_tree_rules(spark, sf001).collect() if r.is_leaf}
    assert {r.node_id: r.predicted_loss for r in found} == shown


@pytest.fixture(scope="module")
def numbers(spark):
    """A category of 51 levels and a number with many values; both matter for the label."""
    draw = random.Random(2)
    rows = [(float(level := draw.randrange(51)), x := draw.random(), level % 7 + 9 * (x > 0.4) + draw.random()) for _ in range(3000)]
    return spark.createDataFrame([([a, b], y) for a, b, y in rows], "features array<double>, label double").cache()


def test_cross_validation_without_enough_rows(spark, sf001):
    prep = claims.prepared(spark, sf001)
    prep = claims.PreparedClaims(**{**vars(prep), "rows": prep.rows.where("id < 0")})
    found = claims.cross_validate(spark, prep, [0, 1], [1, 5]).collect()
    assert [(r.n_rows, r.mean_rmse, r.chosen) for r in found] == [(0, None, False)] * 4


def test_depth_zero_predicts_the_mean_of_the_other_folds(spark, sf001):
    prep = claims.prepared(spark, sf001)
    found = claims.cross_validate(spark, prep, [0, 2], [1]).collect()
    rows = prep.rows.where("split = 'train'").select("label", (claims.md5_bucket(F.col("id")) % 3).alias("fold")).toPandas()
    errors = []
    for fold in range(3):
        held, rest = rows[rows.fold == fold].label, rows[rows.fold != fold].label
        errors.append(((held - rest.mean()) ** 2).mean() ** 0.5)
    assert found[0].mean_rmse == pytest.approx(sum(errors) / 3) and found[0].n_rows == len(rows)
    assert [r.chosen for r in found] == [False, True] and found[1].mean_rmse < found[0].mean_rmse
