"""Ten-class and binary trees on comma-separated numeric lines.

``saved_model_scores``: label-last lines train an entropy tree on raw integer
labels with ten declared classes (all features continuous, depth 5, 32
bins); 30% of lines are held out by a hash of their text.  The model is
saved, loaded back, and the reloaded copy scores id-first lines, one row
per distinct id, written as ``id,prediction`` text lines.

``fit_and_probe``: label-first binary lines train a depth-3 entropy tree on
every valid line, and the tree scores what-if cases given as a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import metrics, trees
from sylva.operators.sinks import write_rejects, write_table, write_text
from sylva.operators.splits import split_label
from sylva.plans.common import memo
from sylva.session import fresh_path
from sylva.sources.points import delimited_status, parse_delimited
from sylva.sources.tables import read_table

POINT_FIELDS = 7
BINARY_FIELDS = 4
N_CLASSES = 10
TRAIN_SHARE = 0.7
POINTS_TREE = dict(algo="classification", impurity="entropy", max_depth=5, max_bins=32)
BINARY_TREE = dict(algo="classification", impurity="entropy", max_depth=3, max_bins=32)


def labelled_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid label-last rows ``label, features, _text, split`` and rejected lines.

    A line whose label is not one of the integer classes 0 to 9 is
    rejected with status ``bad_label``: Spark's classifier would fail the
    whole fit on it.
    """
    rows, rejected = parse_delimited(lines, POINT_FIELDS, label="last")
    in_range = (F.col("label") == F.floor("label")) & (F.col("label") >= 0) & (F.col("label") < N_CLASSES)
    bad_label = rows.filter(~in_range).select(F.col("_text").alias("value"), F.lit("bad_label").alias("status"))
    split = split_label(F.col("_text"), TRAIN_SHARE, "train", "test")
    return rows.filter(in_range).withColumn("split", split), rejected.unionByName(bad_label)


def keyed_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid id-first rows ``id, features`` and rejected lines (headers included)."""
    rows, rejected = parse_delimited(lines, POINT_FIELDS, keyed=True)
    return rows.drop("_text"), rejected


def _vectors(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector("features"))


@dataclass
class PointsFit:
    model: DecisionTreeClassificationModel
    rows: DataFrame  # label, features (array), split
    model_path: str


def fit_points(spark: SparkSession, lines: DataFrame, model_path: str | None = None, overwrite: bool = False) -> PointsFit:
    """Fit the ten-class tree on the training lines and save it."""
    rows, _ = labelled_rows(lines)
    train = trees.declare_classes(_vectors(rows.filter(F.col("split") == "train")), N_CLASSES)
    model = trees.fit_tree(train, trees.TreeParams(**POINTS_TREE))
    path = model_path or fresh_path(spark, "points-model")
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return PointsFit(model, rows.drop("_text"), path)


def points_fit(spark: SparkSession, data_dir: str) -> PointsFit:
    """The ten-class tree of ``data_dir``, fitted and saved once per application."""
    return memo(spark, ("points", data_dir), lambda: fit_points(spark, read_table(spark, data_dir, "point_lines")))


def held_out_scored(fit: PointsFit, model=None) -> DataFrame:
    """Held-out rows ``label, features (array), prediction``."""
    test = fit.rows.filter(F.col("split") == "test").select(
        "label", F.col("features").alias("values"), array_to_vector("features").alias("features")
    )
    scored = (model or fit.model).transform(test)
    return scored.select("label", F.col("values").alias("features"), "prediction")


def held_out_error(fit: PointsFit) -> DataFrame:
    """``n_test, n_wrong, error, accuracy`` of the held-out lines."""
    return metrics.error_rate(held_out_scored(fit))


def reload(fit: PointsFit) -> DecisionTreeClassificationModel:
    return DecisionTreeClassificationModel.load(fit.model_path)


def score_keyed(model, keyed_lines: DataFrame) -> DataFrame:
    """``id, prediction`` per distinct id of the valid keyed lines."""
    rows, _ = keyed_rows(keyed_lines)
    distinct = rows.dropDuplicates(["id"])
    return model.transform(_vectors(distinct)).select("id", "prediction")


def prediction_lines(scored: DataFrame) -> DataFrame:
    """``id,prediction`` text, the id printed as its exact integer."""
    return scored.select(F.concat(F.col("id").cast("string"), F.lit(","), F.col("prediction").cast("string")).alias("value"))


def roundtrip_check(fit: PointsFit, keyed_lines: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """``n_scored, n_differ``: valid keyed rows scored before saving and after reloading.

    The model is saved to ``path`` (an existing path fails unless
    ``overwrite``) and loaded back from there.
    """
    rows, _ = keyed_rows(keyed_lines)
    writer = fit.model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    before = fit.model.copy().setPredictionCol("p_before").setRawPredictionCol("r_before").setProbabilityCol("q_before")
    after = (
        DecisionTreeClassificationModel.load(path)
        .setPredictionCol("p_after")
        .setRawPredictionCol("r_after")
        .setProbabilityCol("q_after")
    )
    scored = after.transform(before.transform(_vectors(rows)))
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_scored"),
        F.count_if(~F.col("p_before").eqNullSafe(F.col("p_after"))).cast("bigint").alias("n_differ"),
    )


def binary_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid label-first binary lines ``label, features`` and rejected lines."""
    rows, rejected = parse_delimited(lines, BINARY_FIELDS, label="first")
    return rows.drop("_text"), rejected


SCENARIOS = [(1, 0.0, 1.0, 0.0), (2, 0.0, 1.0, 1.0)]


def fit_and_probe(spark: SparkSession, binary_lines: DataFrame, scenarios=SCENARIOS, rules_path: str | None = None) -> DataFrame:
    """Fit the binary tree on every valid line and score the what-if cases."""
    rows, _ = binary_rows(binary_lines)
    train = trees.declare_classes(_vectors(rows), 2)
    model = trees.fit_tree(train, trees.TreeParams(**BINARY_TREE))
    if rules_path:
        write_table(trees.node_table(spark, model, ["f0", "f1", "f2"]), rules_path)
    cases = spark.createDataFrame(scenarios, "scenario int, f0 double, f1 double, f2 double")
    vec = cases.withColumn("features", array_to_vector(F.array("f0", "f1", "f2")))
    return model.transform(vec).select("scenario", "f0", "f1", "f2", "prediction")


def point_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file, status, n_lines`` of the three comma-separated files."""
    specs = [("point_lines", POINT_FIELDS, False), ("keyed_lines", POINT_FIELDS, True), ("binary_lines", BINARY_FIELDS, False)]
    parts = [
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("file"), delimited_status(F.col("value"), n, keyed).alias("status")
        )
        for name, n, keyed in specs
    ]
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allp.groupBy("file", "status").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))


# Reports over the line tables of a data folder --------------------------


def binary_parsed(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Label-first lines as ``label, features`` (any field count); the others go to ``rejects``."""
    rows, rejected = parse_delimited(read_table(spark, data_dir, "binary_lines"), None, label="first")
    write_rejects(rejected, rejects or fresh_path(spark, "points-rejected"))
    return rows.select("label", "features")


def label_last_parsed(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Label-last lines with seven fields as ``label, features``; the others go to ``rejects``."""
    rows, rejected = parse_delimited(read_table(spark, data_dir, "point_lines"), POINT_FIELDS, label="last")
    write_rejects(rejected, rejects or fresh_path(spark, "points-rejected"))
    return rows.select("label", "features")


def keyed_parsed(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Id-first lines as ``id, features`` with exact 64-bit ids; the others go to ``rejects``."""
    rows, rejected = keyed_rows(read_table(spark, data_dir, "keyed_lines"))
    write_rejects(rejected, rejects or fresh_path(spark, "points-rejected"))
    return rows


def saved_model_scores(
    spark: SparkSession, data_dir: str, out_path: str | None = None, error_path: str | None = None
) -> DataFrame:
    """Score keyed lines with the saved and reloaded ten-class tree.

    Writes ``id,prediction`` lines to ``out_path``, whose rows are returned, and the
    error on held-out lines to ``error_path``.
    """
    fit = points_fit(spark, data_dir)
    out = out_path or fresh_path(spark, "points-scores")
    write_text(prediction_lines(score_keyed(reload(fit), read_table(spark, data_dir, "keyed_lines"))), out)
    write_table(held_out_error(fit), error_path or fresh_path(spark, "points-error"))
    return spark.read.schema("id long, prediction double").csv(out)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ten-class tree to a fresh path, reload it and compare predictions."""
    fit = points_fit(spark, data_dir)
    return roundtrip_check(fit, read_table(spark, data_dir, "keyed_lines"), fresh_path(spark, "points-roundtrip"))


def misclassified_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out labelled points the ten-class tree gets wrong."""
    return metrics.misclassified(held_out_scored(points_fit(spark, data_dir)))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out labelled points counted by true and predicted label."""
    return metrics.confusion(held_out_scored(points_fit(spark, data_dir)))


def binary_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the binary tree, write its rule table, and score the what-if cases."""
    return fit_and_probe(spark, read_table(spark, data_dir, "binary_lines"), rules_path=fresh_path(spark, "binary-rules"))


def streamed_keyed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keyed lines as a file stream with the saved ten-class tree."""
    from sylva.sources.tables import stream_path
    from sylva.streaming import points as points_stream
    from sylva.streaming.common import StreamPaths

    fit = points_fit(spark, data_dir)
    paths = StreamPaths(fresh_path(spark, "keyed-stream"))
    return points_stream.run(spark, stream_path(data_dir, "keyed_lines"), fit.model_path, paths)
