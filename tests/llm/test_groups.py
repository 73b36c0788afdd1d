"""Thresholds and targets where one source holds nearly everything; all rows are made up."""

import random

from pyspark.sql import functions as F

from sylva.llm import common


def shuffled(df):
    """Whether a text takes part in a shuffle of the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any("SortMergeJoin" in line for line in plan.splitlines())


def test_large_tables_are_joined_by_key(spark):
    assert "broadcast" in common.sent_if_small(spark.range(5), "few", 5)._jdf.queryExecution().logical().toString()
    assert "broadcast" not in common.sent_if_small(spark.range(6), "many", 5)._jdf.queryExecution().logical().toString()
