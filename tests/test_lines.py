"""Line readers: statuses, parsed values and edge cases.

All lines here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from sylva.sources.libsvm import read_svm_lines, with_status
from sylva.sources.points import delimited_status, parse_delimited, parse_points


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def statuses(df):
    return [r["status"] for r in df.collect()]


def test_svm_statuses_first_match_wins(spark):
    df = lines(
        spark,
        [
            "",
            "   ",
            "# a comment",
            "1 1:0.5 3:2",
            "  2 2:1  4:0.25  ",  # spaces around and between pairs
            "x 1:1",
            "1 1:null",
            "1 1:2:3",
            "1 0:1.0 2:3",
            "1 -2:1",
            "1 3:1 2:1",
            "1 2:1 2:1",
            "3",
        ],
    )
    got = statuses(with_status(df))
    assert got == [
        "empty", "empty", "comment", "valid", "valid", "bad_number", "bad_number", "bad_number",
        "bad_index", "bad_index", "not_ascending", "not_ascending", "valid",
    ]


def test_svm_width_rule_only_with_width(spark):
    df = lines(spark, ["1 1:1 5:1", "0 2:1"])
    assert statuses(with_status(df, 4)) == ["too_wide", "valid"]
    assert statuses(with_status(df)) == ["valid", "valid"]


def test_svm_parse_zero_based_with_inferred_width(spark):
    df = lines(spark, ["1 1:0.5 3:2", "0 2:0 7:1e3", "# skip", "2"])
    rows, bad, size = read_svm_lines(df)
    assert size == 7
    got = sorted((r.label, r.size, list(r.indices), list(r.values)) for r in rows.collect())
    assert got == [
        (0.0, 7, [1, 6], [0.0, 1000.0]),
        (1.0, 7, [0, 2], [0.5, 2.0]),
        (2.0, 7, [], []),
    ]
    assert bad.count() == 1


def test_svm_test_file_at_training_width(spark):
    train = lines(spark, ["1 1:1 3:1"])
    _, _, width = read_svm_lines(train)
    test = lines(spark, ["0 2:1", "1 4:1"])
    rows, bad, size = read_svm_lines(test, width)
    assert size == 3
    assert [r.size for r in rows.collect()] == [3]
    assert [r.status for r in bad.collect()] == ["too_wide"]


def test_labelled_point_forms_agree(spark):
    df = lines(
        spark,
        [
            "(1.0,[0.0,2.5,0.0])",
            "(1.0,(3,[1],[2.5]))",
            "1.0,0.0 2.5 0.0",
            "(2.0,[1.0,2.0",  # truncated
            "",
            "(3.0,(3,[2,1],[1.0,1.0]))",  # indices not ascending
            "(3.0,(2,[5],[1.0]))",  # index beyond size
        ],
    )
    rows, rejected = parse_points(df)
    got = [(r.label, list(r.features)) for r in rows.collect()]
    assert got == [(1.0, [0.0, 2.5, 0.0])] * 3
    assert rejected.count() == 4


@pytest.mark.parametrize(
    "value,status",
    [
        ("0,1,1,1", "valid"),
        ("0,0,1,1,", "valid"),
        (" 1 , 0 , 1 , 2 ", "valid"),
        ("0,1,yes,2", "bad_number"),
        ("0,1,1", "wrong_width"),
        ("0,1,1,1,,", "bad_number"),
        ("   ", "empty"),
    ],
)
def test_delimited_statuses(spark, value, status):
    df = lines(spark, [value])
    assert df.select(delimited_status(F.col("value"), 4).alias("s")).first()["s"] == status


def test_keyed_ids_stay_exact_above_2_pow_53(spark):
    big = 2**53 + 1
    df = lines(spark, ["id,f0,f1,f2,f3,f4,f5", f"{big},0,1,2,3,0,1", "12,0,1,?,3,0,1", "13,0,1"])
    rows, rejected = parse_delimited(df, 7, keyed=True)
    got = rows.collect()
    assert [r.id for r in got] == [big]
    assert list(got[0].features) == [0.0, 1.0, 2.0, 3.0, 0.0, 1.0]
    assert sorted(r.status for r in rejected.collect()) == ["bad_number", "header", "wrong_width"]


def test_label_last_accepts_decimal_forms(spark):
    df = lines(spark, ["0.0,1.0,3.0,0.0,3.0,3.0,3", "0, 2, 2, 0, 3, 0, 1", "1,1,1,1,1,2,2,"])
    rows, rejected = parse_delimited(df, 7, label="last")
    got = [(r.label, list(r.features)) for r in rows.collect()]
    assert got == [
        (3.0, [0.0, 1.0, 3.0, 0.0, 3.0, 3.0]),
        (1.0, [0.0, 2.0, 2.0, 0.0, 3.0, 0.0]),
        (2.0, [1.0, 1.0, 1.0, 1.0, 1.0, 2.0]),
    ]
    assert rejected.count() == 0
