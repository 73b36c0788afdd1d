"""Dictionaries that grow, and places in an order that spans many tasks."""

import random

from pyspark.sql import functions as F

from sylva.operators import deliveries


def test_deliveries_keep_indices(spark, tmp_path):
    path = str(tmp_path / "levels")

    def load(number, *values):
        deliveries.add_delivery(spark.createDataFrame([(v,) for v in values], "c string"), ["c"], path, number)
        return {r.level: (r.level_index, r.delivery, r.n_rows) for r in deliveries.dictionaries(spark, path).collect()}

    assert load(1, "x", "y", "y", None) == {"y": (0, 1, 2), "x": (1, 1, 1)}
    grown = load(2, "x", "x", "x", "Y", "z", "z", "y ")
    assert grown == {"y": (0, 1, 2), "x": (1, 1, 4), "z": (2, 2, 2), "Y": (3, 2, 1), "y ": (4, 2, 1)}
    assert load(2, "x", "new") == grown
    assert load(1, "x") == grown
    assert load(3, "w", "x")["w"] == (5, 3, 1)
