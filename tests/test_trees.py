"""Trees on inputs small enough to work out by hand."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from sylva.operators import trees
from sylva.plans.points import fit_and_probe

# Eight label-first rows made up for the test: label, f0, f1, f2.
BINARY = [
    "0,1,1,0", "0,1,1,1", "0,1,1,2",
    "0,0,1,0", "0,0,1,2",
    "1,0,0,1", "1,0,0,2",
    "0,0,0,0",
]


def entropy(*counts):
    n = sum(counts)
    return -sum(c / n * math.log2(c / n) for c in counts if c)


def binary_model(spark):
    df = spark.createDataFrame([(v,) for v in BINARY], "value string")
    rows = df.select(
        F.split("value", ",")[0].cast("double").alias("label"),
        array_to_vector(F.slice(F.split("value", ",").cast("array<double>"), 2, 3)).alias("features"),
    )
    params = trees.TreeParams(algo="classification", impurity="entropy", max_depth=3)
    return trees.fit_tree(trees.declare_classes(rows, 2), params)


def test_binary_tree_structure_matches_hand_computation(spark):
    model = binary_model(spark)
    nodes = {r.node_id: r for r in trees.node_table(spark, model, ["f0", "f1", "f2"]).collect()}
    root = nodes[0]
    assert root.condition == "f1 <= 0.5" and root.n_rows == 8 and root.parent_id is None
    left = 6 / 8 * 0 + 3 / 8 * entropy(2, 1)
    assert abs(root.gain - (entropy(6, 2) - left)) < 1e-9
    assert abs(root.gain - 0.466917) < 1e-6
    inner = [r for r in nodes.values() if r.depth == 1 and not r.is_leaf][0]
    assert inner.condition == "f2 <= 0.5" and abs(inner.gain - 0.918296) < 1e-6
    summary = trees.tree_summary(trees.node_table(spark, model, ["f0", "f1", "f2"])).first()
    assert (summary.depth, summary.n_nodes, summary.n_leaves) == (2, 5, 3)


def test_node_table_laws(spark):
    model = binary_model(spark)
    nodes = trees.node_table(spark, model, ["f0", "f1", "f2"]).collect()
    by_id = {r.node_id: r for r in nodes}
    for r in nodes:
        kids = [c for c in nodes if c.parent_id == r.node_id]
        if r.is_leaf:
            assert not kids and r.gain is None and r.condition is None
        else:
            assert len(kids) == 2 and sum(k.n_rows for k in kids) == r.n_rows and r.gain > 0
            assert all(k.depth == r.depth + 1 for k in kids)
    assert sum(r.n_rows for r in nodes if r.is_leaf) == by_id[0].n_rows


def test_probe_scenarios(spark):
    df = spark.createDataFrame([(v,) for v in BINARY + ["", "0,1,x,1"]], "value string")
    got = {r.scenario: r.prediction for r in fit_and_probe(spark, df).collect()}
    assert got == {1: 0.0, 2: 0.0}


def test_regression_leaf_is_group_mean(spark):
    rows = spark.createDataFrame(
        [(float(y), [float(x)]) for x, ys in {0: [1, 3], 1: [10, 14, 12], 2: [20]}.items() for y in ys],
        "label double, f array<double>",
    ).select("label", array_to_vector("f").alias("features"))
    model = trees.fit_tree(rows, trees.TreeParams(algo="regression", max_depth=2))
    preds = {r.x: r.prediction for r in model.transform(
        spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "x double").select("x", array_to_vector(F.array("x")).alias("features"))
    ).collect()}
    assert preds == {0.0: 2.0, 1.0: 12.0, 2.0: 20.0}


def test_params_are_validated():
    import pytest

    with pytest.raises(ValueError):
        trees.TreeParams(algo="clustering")
    with pytest.raises(ValueError):
        trees.TreeParams(checkpoint_interval=0)
    assert trees.TreeParams(algo="REGRESSION").impurity == "variance"


def test_single_class_gives_a_single_leaf(spark):
    rows = spark.createDataFrame([(0.0, [float(i % 3)]) for i in range(12)], "label double, f array<double>").select(
        "label", array_to_vector("f").alias("features")
    )
    model = trees.fit_tree(trees.declare_classes(rows, 2), trees.TreeParams(algo="classification", impurity="entropy"))
    nodes = trees.node_table(spark, model, ["f"]).collect()
    assert len(nodes) == 1
    root = nodes[0]
    assert root.is_leaf and root.depth == 0 and root.parent_id is None and root.n_rows == 12
    summary = trees.tree_summary(trees.node_table(spark, model, ["f"])).first()
    assert (summary.depth, summary.n_nodes, summary.n_leaves) == (0, 1, 1)


def test_categorical_condition_shows_raw_codes(spark):
    from pyspark.ml.feature import VectorIndexer

    # Made-up codes: slot 0 takes values 5, 7 and 9; label is 1 only for 7.
    data = [(1.0 if v == 7 else 0.0, [float(v)]) for v in (5, 7, 9) for _ in range(10)]
    rows = spark.createDataFrame(data, "label double, f array<double>").select("label", array_to_vector("f").alias("raw"))
    indexer = VectorIndexer(inputCol="raw", outputCol="features", maxCategories=3).fit(rows)
    model = trees.fit_tree(
        trees.declare_classes(indexer.transform(rows), 2), trees.TreeParams(algo="classification", max_depth=1)
    )
    nodes = trees.node_table(spark, model, ["code"], category_values=trees.category_values_of(indexer)).collect()
    root = [r for r in nodes if r.node_id == 0][0]
    assert root.condition in ("code in (7)", "code in (5,9)")
