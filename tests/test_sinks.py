"""Writers refuse existing paths; prediction lines keep exact ids."""

import os

import pytest

from sylva.operators import sinks
from sylva.plans import claims
from sylva.plans.points import prediction_lines
from sylva.sources.tables import read_table
from sylva.streaming import claims as claims_stream
from sylva.streaming.common import StreamPaths


def test_writers_refuse_existing_paths(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id long, s string")
    out = str(tmp_path / "csv")
    sinks.write_csv(df, out)
    with pytest.raises(Exception):
        sinks.write_csv(df, out)
    sinks.write_csv(df, out, overwrite=True)
    assert spark.read.csv(out).count() == 1


def test_prediction_lines_keep_64_bit_ids(spark, tmp_path):
    big = 2**53 + 3
    scored = spark.createDataFrame([(big, 4.0), (7, 0.0)], "id long, prediction double")
    out = str(tmp_path / "pred")
    sinks.write_text(prediction_lines(scored), out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted([f"{big},4.0", "7,0.0"])


def test_claims_stream_restart_repeats_nothing(spark, sf001, tmp_path):
    prep = claims.prepared(spark, sf001)
    test = read_table(spark, sf001, "claim_test")
    parts = test.randomSplit([1.0, 1.0], seed=11)
    source = str(tmp_path / "landing")
    parts[0].write.parquet(os.path.join(source, "p0"))
    paths = StreamPaths(str(tmp_path / "job"))
    claims_stream.run(spark, source + "/*", prep.indexer, prep.features, paths)
    parts[1].write.parquet(os.path.join(source, "p1"))
    out = claims_stream.run(spark, source + "/*", prep.indexer, prep.features, paths)
    expected = prep.rows.filter("split = 'test'").select("id", "features")
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    quarantined = spark.read.parquet(paths.quarantine).count()
    assert quarantined + out.count() == test.count()
