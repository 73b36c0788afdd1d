"""Keyed splits, samples and metrics."""

import pytest
from pyspark.sql import functions as F

from sylva.functions.hashing import md5_bucket
from sylva.operators import metrics
from sylva.operators.splits import holdout_label, sample_by_key, split_by_key


def test_bucket_matches_known_value(spark):
    # md5('12345:1') starts with 'c2a8ed8a'; 0xc2a8ed8a = 3265850762 -> bucket 762.
    import hashlib

    h = int(hashlib.md5(b"12345:1").hexdigest()[:8], 16) % 10000
    got = spark.range(1, 2).select(md5_bucket(F.col("id")).alias("b")).first()["b"]
    assert got == h


def test_keyed_split_disjoint_complete_and_partition_free(spark):
    df = spark.range(0, 5000).withColumn("id", F.col("id") % 1700)
    parts = split_by_key(df, F.col("id"), [0.75, 0.25])
    again = split_by_key(df.repartition(7), F.col("id"), [0.75, 0.25])
    a = [sorted(r.id for r in p.collect()) for p in parts]
    b = [sorted(r.id for r in p.collect()) for p in again]
    assert a == b
    assert len(a[0]) + len(a[1]) == 5000
    assert not set(a[0]) & set(a[1])


def test_sample_independent_of_split(spark):
    df = spark.range(0, 20000)
    sampled = sample_by_key(df, F.col("id"), 0.1)
    n = sampled.count()
    assert 1700 < n < 2300
    train_share = sampled.filter(md5_bucket(F.col("id")) < 7500).count() / n
    assert 0.7 < train_share < 0.8
    assert sample_by_key(df, F.col("id"), 1.0).count() == 20000


def test_holdout_fraction_bounds(spark):
    with pytest.raises(ValueError):
        holdout_label(F.col("x"), 1.0)
    df = spark.range(0, 1000).select(F.col("id").cast("string").alias("x"))
    assert df.filter(holdout_label(F.col("x"), 0.0) == "test").count() == 0


def test_metrics_on_empty_and_small_inputs(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    e = metrics.error_rate(empty).first()
    assert e.n_test == 0 and e.error is None and e.accuracy is None
    assert metrics.rmse(empty).first().rmse is None
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 0.0), (0.0, 0.0), (3.0, 3.0)], "label double, prediction double")
    assert metrics.accuracy(df).first().accuracy == 0.75
    assert abs(metrics.rmse(df).first().rmse - 1.0) < 1e-12
    got = {(r.split, r.metric): r.value for r in metrics.split_metrics(df.withColumn("split", F.lit("t")), "classification").collect()}
    assert got == {("t", "rows"): 4.0, ("t", "accuracy"): 0.75}
