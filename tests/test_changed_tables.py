"""Reports follow their tables when these change during an application."""

from sylva.plans import svm


def test_a_changed_table_gives_a_new_answer(spark, tmp_path):
    def write(name, lines, mode="overwrite"):
        spark.createDataFrame([(line,) for line in lines], "value string").write.mode(mode).parquet(str(tmp_path / name))

    write("svm_lines.parquet", ["1 1:1", "2 1:2"] * 5)
    write("svm_test_lines.parquet", ["1 1:1"])
    assert svm.tree_summary(spark, str(tmp_path)).first().n_train_rows == 10
    assert svm.svm_data(spark, str(tmp_path)) is svm.svm_data(spark, str(tmp_path))
    write("svm_lines.parquet", ["3 1:3"] * 4, "append")
    assert svm.tree_summary(spark, str(tmp_path)).first().n_train_rows == 14
