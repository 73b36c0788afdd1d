"""Very long but valid text lines, and sizes no machine could hold, made up for the test."""

from pyspark.sql import functions as F

from sylva.sources.libsvm import line_status
from sylva.sources.points import parse_points, point_form


def test_a_line_with_many_pairs_is_valid(spark):
    line = "1 " + " ".join(f"{i}:0.5" for i in range(1, 100_001))
    lines = spark.createDataFrame([(line,), (line + " x",)], "value string")
    assert [r[0] for r in lines.select(line_status(F.col("value"))).collect()] == ["valid", "bad_number"]


def test_points_with_many_features_are_valid(spark):
    many = ",".join(["1.5"] * 100_000)
    lines = [f"(2.0,[{many}])", "2.0," + many.replace(",", " ")]
    found = spark.createDataFrame([(x,) for x in lines], "value string").select(point_form(F.col("value")))
    assert [r[0] for r in found.collect()] == ["dense", "spaced"]


def test_a_huge_declared_size_is_rejected(spark):
    lines = spark.createDataFrame([("(1.0,(2147483647,[0],[1.0]))",), ("(1.0,(3,[0],[1.0]))",)], "value string")
    points, rejected = parse_points(lines)
    assert [list(r.features) for r in points.collect()] == [[1.0, 0.0, 0.0]]
    assert rejected.count() == 1


def test_wide_sparse_points_equal_their_dense_form(spark):
    n = 2**20
    dense = ",".join(["0.0"] * 7 + ["2.5"] + ["0.0"] * (n - 9) + ["-1.0"])
    lines = [f"(1.0,({n},[7,{n - 1}],[2.5,-1.0]))", f"(1.0,[{dense}])", "(1.0,(3,[],[]))", "(1.0,(0,[],[]))"]
    points, rejected = parse_points(spark.createDataFrame([(x,) for x in lines], "value string"))
    found = points.select("_width", F.size("features"), F.hash("features")).collect()
    assert [r[0] for r in found] == [r[1] for r in found] == [n, n, 3, 0]
    assert found[0][2] == found[1][2]
    assert rejected.isEmpty()
