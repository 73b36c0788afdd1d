"""CSV exchange loses nothing; daily counts don't depend on how records arrive.  All rows are made up."""

import math
from datetime import date, datetime

import pytest

from compare import assert_same, duck
from sylva.plans import claims, claims_sql, risk
from sylva.sources.exchange import read_csv, write_csv
from sylva.sources.tables import read_table
from sylva.streaming import risk as risk_stream
from sylva.streaming.common import StreamPaths, drain

TEXTS = ["a", "", None, ' x ,"y"\\', "l1\nl2\r\nl3\rz", "NaN", '"', "\\N", "01", "1.0", "#x", '""', "\t", " ", "\n", ",", "null"]
NUMBERS = [1.5, math.nan, None, 1e-7, 0.1, -0.0, 1e300, 123456789.123]


def test_every_cell_survives(spark, scratch):
    rows = [(2**53 + i, text, NUMBERS[i % len(NUMBERS)]) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id long, `a kind` string, x double")
    write_csv(df.select("x", "a kind", "id"), scratch + "/out")
    back = read_csv(spark, scratch + "/out", df.schema)
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_a_missing_column_is_named(spark, scratch):
    write_csv(spark.range(3), scratch + "/out")
    with pytest.raises(ValueError, match="lacks the columns loss"):
        read_csv(spark, scratch + "/out", spark.createDataFrame([], "id long, loss double").schema)


def test_claims_from_csv_equal_those_from_tables(spark, sf001, scratch):
    for name in ("claim_train", "claim_test"):
        table = read_table(spark, sf001, name)
        write_csv(table.select(*reversed(table.columns)), f"{scratch}/{name}")
    found = claims.prepare_csv(spark, f"{scratch}/claim_train", f"{scratch}/claim_test").rows
    assert_same(found, duck(sf001), claims_sql.PREPARE_CLAIMS_SQL)


def test_daily_counts_in_any_order_and_after_a_restart(spark, sf001, scratch):
    fit = risk.risk_fit(spark, sf001)
    rows = [(i, "1", "0", str(i % 3), datetime(2026, 1, 1 + i % 4, 23, 59)) for i in range(60)]
    rows += [(100, " 1.0", "0", "2", None), (101, "?", "0", "2", datetime(2026, 1, 1)), rows[5], rows[0]]
    labels = {r.id: r.predicted_label for r in risk.score_preview(fit.model, spark.createDataFrame(rows, "id long, cat_1 string, cat_2 string, cat_3 string, received_at timestamp")).collect()}
    expected = {}
    for i, *_, at in {row[0]: row for row in rows if row[0] in labels}.values():
        key = (at and date(at.year, at.month, at.day), labels[i])
        expected[key] = expected.get(key, 0) + 1
    paths = StreamPaths(scratch + "/counts")
    # The second half arrives after a stop, with records of the same days and ids again.
    for part in (rows[::-2], rows[::2] + rows[::3]):
        df = spark.createDataFrame(part, "id long, cat_1 string, cat_2 string, cat_3 string, received_at timestamp")
        df.repartition(3).write.mode("append").parquet(scratch + "/arrived")
        drain(risk_stream.start_daily_counts(spark, scratch + "/arrived", fit.model_path, paths, max_files_per_trigger=1))
    assert {(r.day, r.predicted_label): r.n_records for r in risk_stream.daily_counts(spark, paths).collect()} == expected
