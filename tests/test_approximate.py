"""Queries without an exact answer, checked against brute force or bounds."""

import math
import os

import pandas as pd
import pytest

from sylva.plans import claims, points, svm
from sylva.sources.tables import CLAIM_CATEGORICAL, CLAIM_CONTINUOUS


def test_approx_cardinality_within_five_percent(spark, sf001):
    exact = {r.column_name: r.n_levels for r in claims.category_cardinality(spark, sf001).collect()}
    est = {r.column_name: (r.n_levels_estimate, r.over_bins) for r in claims.approx_category_cardinality(spark, sf001).collect()}
    assert set(est) == set(CLAIM_CATEGORICAL)
    for c, n in exact.items():
        assert abs(est[c][0] - n) <= 0.05 * n
        if abs(n - 32) > 0.05 * 32:
            assert est[c][1] == (n > 32)


def test_cont_bins_ranks_match_brute_force(spark, sf001):
    rows = claims.continuous_bins(spark, sf001).collect()
    df = pd.read_parquet(os.path.join(sf001, "claim_train.parquet"))
    num = df.select_dtypes("number")
    complete = df[df.notna().all(axis=1) & ~num.isin([math.inf, -math.inf]).any(axis=1)]
    n = len(complete)
    by_col = {}
    for r in rows:
        by_col.setdefault(r.column_name, []).append((r.k, r.threshold))
    assert set(by_col) == set(CLAIM_CONTINUOUS)
    for c, pairs in by_col.items():
        pairs.sort()
        values = complete[c].sort_values().to_numpy()
        thresholds = [t for _, t in pairs]
        assert thresholds == sorted(set(thresholds))
        if complete[c].nunique() < 32:
            assert thresholds == sorted(complete[c].unique())[:-1]
            continue
        for k, t in pairs:
            lo = (values < t).sum()
            hi = (values <= t).sum()
            target = k * n / 32
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_bernoulli_sample_bounds(spark, sf001):
    full = svm.training_rows(spark, sf001)
    n = full.count()
    got = svm.sample(spark, sf001).collect()
    assert abs(len(got) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    counts = {}
    for r in full.collect():
        key = (r.label, tuple(r.indices), tuple(r.values))
        counts[key] = counts.get(key, 0) + 1
    for r in got:
        key = (r.label, tuple(r.indices), tuple(r.values))
        assert counts.get(key, 0) > 0
        counts[key] -= 1
    assert svm.sample(spark, sf001, fraction=1.0).count() == n


def test_svm_tree_summary(spark, sf001):
    s = svm.tree_summary(spark, sf001).first()
    assert s.n_nodes == 2 * s.n_leaves - 1 and s.depth <= 5
    assert s.n_train_rows == svm.training_rows(spark, sf001).count()


def test_keyed_stream_equals_batch(spark, sf001):
    batch = {(r.id, r.prediction) for r in points.saved_model_scores(spark, sf001).collect()}
    streamed = points.streamed_keyed_scores(spark, sf001).collect()
    assert len({r.id for r in streamed}) == len(streamed)
    assert {(r.id, r.prediction) for r in streamed} == batch


def test_export_fields_parse_back(spark, sf001):
    from pyspark.sql import functions as F

    lines = claims.exported_lines(spark, sf001)
    fields = F.split("line", ",")
    parsed = lines.select(
        "split",
        fields[0].cast("bigint").alias("id"),
        F.when(fields[1] == "", None).otherwise(fields[1].cast("double")).alias("label"),
        F.slice(fields, 3, 125).cast("array<double>").alias("features"),
        F.size(fields).alias("n_fields"),
    )
    assert parsed.filter("n_fields != 127").count() == 0
    rows = claims.prepared_rows(spark, sf001)
    key = ["split", "id", "label", "features"]
    a = parsed.select(*key).groupBy(*key).count()
    b = rows.select(*key).groupBy(*key).count()
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("bad", [-0.1, 1.0, 1.5])
def test_holdout_rejects_bad_fraction(spark, sf001, bad):
    with pytest.raises(ValueError):
        svm.holdout(spark, sf001, bad)
