"""Generic operators: column rules, encoders, dictionaries, duplicates."""

import pytest
from pyspark.sql import functions as F

from sylva.functions.encode import csv_line, libsvm_line, libsvm_sparse_line
from sylva.operators import categories, columns, duplicates
from sylva.operators.splits import train_test
from sylva.sources.libsvm import read_svm_lines


def test_select_features_keeps_order_and_marks_categories(spark):
    df = spark.createDataFrame([], "id long, cat2 string, cont1 double, cat1 string, label double, cat9 string")
    got = columns.select_features(df, dropped=("cat9",))
    assert got == [("cat2", "idx_cat2", True), ("cont1", "cont1", False), ("cat1", "idx_cat1", True)]


def test_libsvm_encoding_round_trips(spark):
    df = spark.createDataFrame([(3.0, 0.0, 1.0, 1.0), (0.0, 2.0, 0.0, 0.5)], "label double, a double, b double, c double")
    lines = df.select(libsvm_line(F.col("label"), [F.col("a"), F.col("b"), F.col("c")]).alias("value"))
    assert [r.value for r in lines.collect()] == ["3 1:0 2:1 3:1", "0 1:2 2:0 3:0.5"]
    rows, bad, size = read_svm_lines(lines)
    assert size == 3 and bad.count() == 0
    assert [list(r.values) for r in rows.collect()] == [[0.0, 1.0, 1.0], [2.0, 0.0, 0.5]]


def test_null_feature_gives_null_line(spark):
    df = spark.createDataFrame([(1.0, None)], "label double, a double")
    assert df.select(libsvm_line(F.col("label"), [F.col("a")]).alias("l")).first().l is None


def test_sparse_and_csv_lines(spark):
    df = spark.createDataFrame([(1.0, [0, 4], [2.5, 1.0], 7, None)], "label double, i array<int>, v array<double>, id long, x double")
    row = df.select(
        libsvm_sparse_line(F.col("label"), F.col("i"), F.col("v")).alias("s"), csv_line([F.col("id"), F.col("x")]).alias("c")
    ).first()
    assert row.s == "1 1:2.5 5:1" and row.c == "7,"


def test_dictionary_ties_and_exact_levels(spark):
    # Made-up levels: case and trailing-space variants are distinct.
    a = spark.createDataFrame([("B",), ("b",), ("B ",), ("B",), ("A",), (None,)], "c string")
    b = spark.createDataFrame([("A",), ("b",)], "c string")
    d = {r.level: (r.n_rows, r.level_index) for r in categories.dictionary([a, b], ["c"]).collect()}
    assert d == {"A": (2, 0), "B": (2, 1), "b": (2, 2), "B ": (1, 3)}
    model, levels = categories.fit_indexer([a, b], ["c"])
    assert levels["c"] == ["A", "B", "b", "B "]
    card = categories.cardinality([a, b], ["c"]).first()
    assert card.n_levels == 4
    unseen = categories.unseen_levels(b.union(spark.createDataFrame([("Z",)], "c string")), a, ["c"]).collect()
    assert [(r.level, r.n_test_rows) for r in unseen] == [("Z", 1)]


def test_feature_arrays_keep_the_order_of_columns(spark):
    rows = spark.createDataFrame([(7, "x", 0.5, "y"), (8, "", 1.5, "x")], "id long, a string, b double, c string")
    levels = {"a": ["x", ""], "c": ["z", "y", "x"]}
    got = categories.with_feature_array(rows, ["a", "b", "c"], levels)
    assert sorted(map(tuple, got.collect())) == [(7, [0.0, 0.5, 1.0]), (8, [1.0, 1.5, 2.0])]
    assert [r.features for r in categories.with_feature_array(rows, ["b"], {}).select("features").collect()] == [[0.5], [1.5]]
    with pytest.raises(Exception, match="KeyError"):
        categories.with_feature_array(rows, ["a"], {"a": ["x"]}).collect()


def test_repeated_keys_null_and_nan_are_equal(spark):
    df = spark.createDataFrame(
        [(1, None, float("nan")), (1, None, float("nan")), (2, "x", 1.0), (2, "x", 2.0), (3, "y", 0.0)],
        "id long, s string, d double",
    )
    got = {r.id: (r.n_rows, r.n_versions, r.conflicting) for r in duplicates.repeated_keys(df, "id").collect()}
    assert got == {1: (2, 1, False), 2: (2, 2, True)}


def test_repeated_keys_tell_null_positions_apart(spark):
    df = spark.createDataFrame(
        [(1, "a", None, 0.0), (1, None, "a", 0.0), (2, "b", "c", 0.0), (2, "b", "c", -0.0)],
        "id long, s string, t string, d double",
    )
    got = {r.id: (r.n_rows, r.n_versions) for r in duplicates.repeated_keys(df, "id").collect()}
    assert got == {1: (2, 2), 2: (2, 1)}


def test_train_test_prefers_supplied_test(spark):
    df = spark.range(100)
    other = spark.range(5)
    tr, te = train_test(df, other)
    assert te.count() == 5 and tr.count() == 100
    tr, te = train_test(df, None, 0.2, key=F.col("id"))
    assert tr.count() + te.count() == 100 and 5 < te.count() < 40
