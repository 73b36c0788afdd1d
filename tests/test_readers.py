"""Generic readers over files written by the test (made-up rows)."""

import os

import pytest
from pyspark.sql import types as T

from sylva.sources import text


def write_lines(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_libsvm_reader_and_dispatch(spark, tmp_path):
    path = write_lines(str(tmp_path), "a.txt", ["1 1:0.5 3:2", "# comment", "", "0 2:1"])
    native = text.read_libsvm(spark, path, num_features=5).collect()
    assert [r.features.size for r in native] == [5, 5]
    rows, bad, width = text.load_dataset(spark, path, "libsvm")
    assert width == 3 and rows.count() == 2 and bad.count() == 2
    with pytest.raises(ValueError):
        text.load_dataset(spark, path, "csv")


def test_dense_dispatch_checks_width(spark, tmp_path):
    path = write_lines(str(tmp_path), "d.txt", ["(1.0,[1.0,2.0])", "(0.0,[1.0])", "2.0,3.0 4.0", "junk"])
    rows, rejected, width = text.load_dataset(spark, path, "dense", num_features=2)
    assert sorted(r.label for r in rows.collect()) == [1.0, 2.0]
    assert rejected.count() == 2 and width == 2


def test_csv_readers_and_small_sources(spark, tmp_path):
    path = write_lines(str(tmp_path), "c.csv", ["id,cat_1,label", "1,0,2", "2, 1,3"])
    strings = text.read_csv_strings(spark, path)
    assert [f.dataType for f in strings.schema.fields] == [T.StringType()] * 3
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("cat_1", T.StringType()), T.StructField("label", T.IntegerType())])
    typed = text.read_csv_typed(spark, path, schema)
    assert [r.label for r in typed.collect()] == [2, 3]
    assert [r.id for r in text.from_range(spark, 1, 4).collect()] == [1, 2, 3, 4]
    assert text.from_values(spark, [("a",), ("b",)], "value string").count() == 2
    assert text.read_text(spark, path).count() == 3
