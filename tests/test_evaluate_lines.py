"""Either kind of tree on LIBSVM lines and labelled points, with and without a test file."""

import pytest

from sylva.operators.trees import TreeParams
from sylva.plans import dense, svm


@pytest.fixture(scope="module")
def svm_lines(spark):
    """The label is 10 where the second slot is above 20, else 2; one line is broken."""
    rows = [(f"{10 if i % 41 > 20 else 2} 1:{i % 3 + 1} 2:{i % 41 + 1}.5 3:{i}",) for i in range(400)]
    return spark.createDataFrame([*rows, ("2 0:1",)], "value string")


@pytest.fixture(scope="module")
def point_lines(spark):
    rows = [(f"({10 if i % 41 > 20 else 2}.0,[{i % 3},{i % 41}.5])",) for i in range(400)]
    return spark.createDataFrame([*rows, ("(2.0,[1.0])",), ("(2.0,[",)], "value string")


def values(result):
    return {(r.split, r.metric): r.value for r in result.metrics.collect()}


@pytest.mark.parametrize("algo, metric, best", [("classification", "accuracy", 1.0), ("regression", "rmse", 0.0)])
def test_both_trees_on_both_formats(svm_lines, point_lines, algo, metric, best, tmp_path):
    params = TreeParams(algo=algo)
    for name, result, rejected in (
        ("svm", svm.evaluate_lines(svm_lines, params), 1),
        ("points", dense.evaluate(point_lines, 2, params=params), 2),
    ):
        table = values(result)
        assert table["train", "rows"] + table["test", "rows"] == 400 and 40 < table["test", "rows"] < 120
        assert table["train", metric] == pytest.approx(best, abs=1e-9)
        assert table["test", metric] == pytest.approx(best, abs=1e-9)
        result.write_side_tables(str(tmp_path / name))
        read = svm_lines.sparkSession.read.parquet
        assert read(str(tmp_path / name / "rejected_counts")).first().n_rows == rejected
        assert read(str(tmp_path / name / "tree")).first().n_nodes == 3


def test_a_given_test_file_is_used_whole(svm_lines, point_lines):
    params = TreeParams(algo="regression")
    assert values(svm.evaluate_lines(svm_lines, params, svm_lines.limit(50)))["test", "rows"] == 50
    assert values(dense.evaluate(point_lines, 2, params=params, test_lines=point_lines))["test", "rows"] == 400


def test_regression_on_the_tables(spark, sf001, tmp_path):
    table = {(r.split, r.metric): r.value for r in svm.evaluate(spark, sf001, TreeParams(algo="regression"), str(tmp_path / "out")).collect()}
    assert 0 < table["train", "rmse"] < 2 and 0 < table["test", "rmse"] < 2
