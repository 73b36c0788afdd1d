"""Property tests: encoding then parsing is the identity; splits are stable."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sylva.functions.encode import libsvm_line, libsvm_sparse_line
from sylva.functions.hashing import md5_bucket
from sylva.sources.libsvm import read_svm_lines

finite = st.floats(min_value=-1e300, max_value=1e300, allow_nan=False, allow_infinity=False, width=64)
rows = st.lists(st.tuples(st.integers(0, 9), finite, finite, finite), min_size=1, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_dense_encoding_round_trips(spark, data):
    df = spark.createDataFrame([(float(l), a, b, c) for l, a, b, c in data], "label double, a double, b double, c double")
    lines = df.select(libsvm_line(F.col("label"), [F.col("a"), F.col("b"), F.col("c")]).alias("value"))
    parsed, bad, size = read_svm_lines(lines, 3)
    assert bad.count() == 0 and size == 3
    got = sorted((r.label, tuple(r.values)) for r in parsed.collect())
    want = sorted((float(l), (a + 0.0, b + 0.0, c + 0.0)) for l, a, b, c in data)
    assert got == want


sparse_rows = st.lists(
    st.tuples(st.integers(0, 4), st.dictionaries(st.integers(0, 30), finite, max_size=6)), min_size=1, max_size=30
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=sparse_rows)
def test_sparse_encoding_round_trips(spark, data):
    records = [(float(l), sorted(d), [d[k] for k in sorted(d)]) for l, d in data]
    df = spark.createDataFrame(records, "label double, i array<int>, v array<double>")
    lines = df.select(libsvm_sparse_line(F.col("label"), F.col("i"), F.col("v")).alias("value"))
    parsed, bad, _ = read_svm_lines(lines, 31)
    assert bad.count() == 0
    got = sorted((r.label, tuple(r.indices), tuple(r.values)) for r in parsed.collect())
    want = sorted((l, tuple(i), tuple(x + 0.0 for x in v)) for l, i, v in records)
    assert got == want


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(-(2**62), 2**62), min_size=1, max_size=60), parts=st.integers(1, 9))
def test_bucket_ignores_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    a = sorted((r.k, r.b) for r in df.select("k", md5_bucket(F.col("k")).alias("b")).collect())
    b = sorted((r.k, r.b) for r in df.repartition(parts).select("k", md5_bucket(F.col("k")).alias("b")).collect())
    assert a == b and all(0 <= x < 10000 for _, x in a)
