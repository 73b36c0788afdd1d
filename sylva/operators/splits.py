"""Repeatable sampling and splitting.

Keyed variants hash a key into one of 10000 buckets (see
:mod:`sylva.functions.hashing`), so all rows of a key fall together and the
outcome does not depend on partitioning; they are plain filters, so the
scan, the split and the next stage stay in one pipelined stage.
Sampling and splitting use different salts so the sample does not select
along split lines.  The unkeyed variants wrap Spark's Bernoulli sampler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.hashing import BUCKETS, SAMPLE_SALT, SPLIT_SALT, md5_bucket


def _check_fraction(fraction: float, upper_inclusive: bool = True) -> None:
    ok = 0.0 <= fraction <= 1.0 if upper_inclusive else 0.0 <= fraction < 1.0
    if not ok:
        bound = "[0, 1]" if upper_inclusive else "[0, 1)"
        raise ValueError(f"fraction {fraction} must lie in {bound}")


def sample_by_key(df: DataFrame, key: Column, fraction: float, salt: str = SAMPLE_SALT) -> DataFrame:
    """Rows whose key bucket is below ``fraction`` x 10000; 1.0 keeps all."""
    _check_fraction(fraction)
    if fraction >= 1.0:
        return df
    return df.filter(md5_bucket(key, salt) < F.lit(int(round(fraction * BUCKETS))))


def sample_rows(df: DataFrame, fraction: float = 1.0, seed: int | None = None) -> DataFrame:
    """Bernoulli sample without replacement; each row kept independently."""
    _check_fraction(fraction)
    if fraction >= 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def split_label(
    key: Column,
    cut: float,
    below: str,
    above: str,
    salt: str = SPLIT_SALT,
) -> Column:
    """``below`` when the key's bucket is under ``cut`` x 10000, else ``above``."""
    return F.when(md5_bucket(key, salt) < F.lit(int(round(cut * BUCKETS))), below).otherwise(above)


def split_by_key(df: DataFrame, key: Column, weights: list[float], salt: str = SPLIT_SALT) -> list[DataFrame]:
    """Disjoint, complete split by key bucket into parts sized by ``weights``."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    bucket = md5_bucket(key, salt)
    cuts, acc = [], 0.0
    for w in weights:
        lo = int(round(acc / total * BUCKETS))
        acc += w
        hi = int(round(acc / total * BUCKETS))
        cuts.append((lo, hi))
    return [df.filter((bucket >= lo) & (bucket < hi)) for lo, hi in cuts]


def split_rows(df: DataFrame, weights: list[float], seed: int | None = None) -> list[DataFrame]:
    """Spark's random split; repeatable only under the same partitioning."""
    return df.randomSplit(weights, seed)


def holdout_label(key: Column, frac_test: float, salt: str = SPLIT_SALT) -> Column:
    """``test`` for a ``frac_test`` share of keys, else ``train``.

    ``frac_test`` must lie in [0, 1): holding out every row leaves nothing
    to train on.
    """
    _check_fraction(frac_test, upper_inclusive=False)
    return split_label(key, frac_test, "test", "train", salt)


def train_test(
    train: DataFrame, test: DataFrame | None = None, frac_test: float = 0.2, key: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Training and test rows: a supplied test table wins, else a holdout.

    Without ``test``, a ``frac_test`` share of ``train`` is held out by the
    hash of ``key`` (repeatable) or, without a key, by Spark's random split.
    """
    _check_fraction(frac_test, upper_inclusive=False)
    if test is not None:
        return train, test
    if key is not None:
        held = md5_bucket(key) < F.lit(int(round(frac_test * BUCKETS)))
        return train.filter(~held), train.filter(held)
    if frac_test == 0.0:
        return train, train.limit(0)
    rest, held = train.randomSplit([1.0 - frac_test, frac_test], seed=12345)
    return rest, held
