"""Classification trees on LIBSVM lines.

Training and test lines are validated line by line; bad lines are counted
and quarantined instead of failing the job.  The training width is the
largest index among valid training lines, and test lines wider than that
are rejected so test vectors match training vectors.  Labels are indexed
by frequency; feature slots with at most ten distinct values (zeros of
omitted slots included) are categorical.  A Gini tree (depth 5, 32 bins)
is trained and evaluated on both files.  Variants compare impurities,
sweep depth and node size, and train with a checkpointed node cache.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import metrics, trees
from sylva.operators.indexing import slot_categories
from sylva.operators.ranking import ranked
from sylva.operators.sinks import write_rejects, write_table
from sylva.operators.splits import holdout_label, sample_rows, train_test
from sylva.plans.common import memo
from sylva.plans.evaluate import Evaluation, train_and_evaluate
from sylva.session import fresh_path, shared_dir
from sylva.sources.libsvm import parse_pairs, read_svm_lines, with_status
from sylva.sources.tables import read_table

MAX_CATEGORIES = 10
#: Lines in a file of the validated copy.
ROWS_PER_FILE = 50_000
SVM_TREE = dict(algo="classification", impurity="gini", max_depth=5, max_bins=32)


@dataclass
class SvmData:
    """Valid training and test rows, their quarantines and the width."""

    train: DataFrame
    test: DataFrame
    train_rejected: DataFrame
    test_rejected: DataFrame
    width: int


def load(train_lines: DataFrame, test_lines: DataFrame | None = None, frac_test: float = 0.2) -> SvmData:
    """Validate and parse both files; the test file is read at the training width.

    Without a test file, a ``frac_test`` share of the valid lines is held out by a
    hash of their text, so equal lines fall together.
    """
    train, train_bad, width = read_svm_lines(train_lines)
    if test_lines is not None:
        test, test_bad, _ = read_svm_lines(test_lines, width)
    else:
        train, test = train_test(train, frac_test=frac_test, key=F.col("_text"))
        test_bad = train_bad.limit(0)
    return SvmData(train, test, train_bad, test_bad, width)


def svm_data(spark: SparkSession, data_dir: str) -> SvmData:
    """Validated training and test lines of ``data_dir``, parsed once per application."""
    return memo(
        spark,
        ("svm-data", data_dir),
        lambda: load(read_table(spark, data_dir, "svm_lines"), read_table(spark, data_dir, "svm_test_lines")),
    )


def public_rows(rows: DataFrame) -> DataFrame:
    """``label, size, indices, values`` as readers return them."""
    return rows.select("label", "size", "indices", "values")


def vector_rows(spark: SparkSession, rows: DataFrame, width: int, split: str) -> DataFrame:
    """``split, label, raw_features`` with sparse vectors of size ``width``.

    The valid lines are written once to the shared folder and read back with
    Spark's LIBSVM reader at the given width: the copy cuts the lineage of
    the validation step (lost executors re-read it instead of re-parsing
    the raw file) and the reader builds sparse vectors natively.
    """
    path = fresh_path(spark, f"svm-{split}")
    # Files of bounded length let the tree's passes over the copy run in parallel.
    rows.select(F.col("_text").alias("value")).write.option("maxRecordsPerFile", ROWS_PER_FILE).text(path)
    vectors = spark.read.format("libsvm").option("numFeatures", int(width)).load(path)
    return vectors.select(
        F.lit(split).alias("split"),
        "label",
        F.col("features").alias("raw_features"),
    )


def featurize(spark: SparkSession, data: SvmData) -> tuple[DataFrame, object, object]:
    """Vectors, label indices and categorical slots, fitted on training rows.

    The result is persisted: every tree of the evaluation, the impurity
    comparison and the parameter sweep reads it several times.
    """
    train_vec = vector_rows(spark, data.train, data.width, "train")
    test_vec = vector_rows(spark, data.test, data.width, "test")
    label_model = StringIndexer(
        inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc", handleInvalid="keep"
    ).fit(train_vec)
    slot_model = VectorIndexer(
        inputCol="raw_features", outputCol="features", maxCategories=MAX_CATEGORIES, handleInvalid="keep"
    ).fit(train_vec)
    both = train_vec.unionByName(test_vec)
    indexed = slot_model.transform(label_model.transform(both)).select("split", "label_index", "features")
    return indexed.persist(StorageLevel.MEMORY_AND_DISK), label_model, slot_model


def prepared_features(spark: SparkSession, data_dir: str):
    """Feature vectors and dictionaries of ``data_dir``, built once per application."""
    return memo(spark, ("svm-features", data_dir), lambda: featurize(spark, svm_data(spark, data_dir)))


def fit(indexed: DataFrame, params: trees.TreeParams):
    """Fit on the training rows of ``indexed``; returns the tree."""
    # ``indexed`` is already persisted by :func:`featurize`.
    return trees.fit_tree(indexed.filter(F.col("split") == "train"), params, label_col="label_index", persist=False)


def evaluation_table(indexed: DataFrame, tree, label_model, width: int) -> DataFrame:
    """``split, metric, value``: rows and accuracy per split, width and classes."""
    scored = tree.transform(indexed)
    per_split = metrics.split_metrics(scored, "classification", label="label_index")
    spark = indexed.sparkSession
    overall = spark.createDataFrame(
        [("all", "num_features", float(width)), ("all", "num_classes", float(len(label_model.labels)))],
        "split string, metric string, value double",
    )
    return per_split.unionByName(overall)


def evaluate_lines(
    lines: DataFrame, params: trees.TreeParams, test_lines: DataFrame | None = None, frac_test: float = 0.2
) -> Evaluation:
    """Train either kind of tree on LIBSVM ``lines`` and evaluate it.

    A regression tree learns the labels as numbers.  Without ``test_lines`` a
    ``frac_test`` share of the valid lines is held out.
    """
    data = load(lines, test_lines, frac_test)
    train, test = (
        vector_rows(lines.sparkSession, rows, data.width, split).select("label", F.col("raw_features").alias("features"))
        for split, rows in (("train", data.train), ("test", data.test))
    )
    model, table = train_and_evaluate(train, test, params, MAX_CATEGORIES)
    rejected = [bad.withColumn("file", F.lit(f)) for f, bad in (("train", data.train_rejected), ("test", data.test_rejected))]
    return Evaluation(table, rejected[0].unionByName(rejected[1]), model, data.width)


def evaluate(
    spark: SparkSession, data_dir: str, params: trees.TreeParams | None = None, out_dir: str | None = None
) -> DataFrame:
    """Train a Gini tree on the LIBSVM lines and report accuracy and counts.

    Writes the rejected lines with their number by file and status, and the tree's
    depth and node count, below ``out_dir``.  With ``params`` for regression, the tree
    learns the labels as numbers and its RMSE is reported.
    """
    if params is not None and params.algo == "regression":
        result = evaluate_lines(
            read_table(spark, data_dir, "svm_lines"), params, read_table(spark, data_dir, "svm_test_lines")
        )
        result.write_side_tables(out_dir or fresh_path(spark, "svm-evaluation"), ["file", "status"])
        return result.metrics
    indexed, label_model, _ = prepared_features(spark, data_dir)
    tree = gini_tree(spark, data_dir) if params is None else fit(indexed, params)
    out = out_dir or fresh_path(spark, "svm-evaluation")
    write_rejects(rejected_lines(spark, data_dir), f"{out}/rejected", ["file", "status"])
    write_table(spark.createDataFrame([(tree.depth, tree.numNodes)], "depth int, n_nodes int"), f"{out}/tree")
    return evaluation_table(indexed, tree, label_model, svm_data(spark, data_dir).width)


def evaluate_regressor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a regression tree on four fifths of the LIBSVM lines: rows, width, RMSE and tree size of both parts.

    Rejected lines with their number by status go below ``out_dir``.
    """
    lines = read_table(spark, data_dir, "svm_lines")
    result = evaluate_lines(lines, trees.TreeParams(algo="regression"))
    result.write_side_tables(out_dir or fresh_path(spark, "svm-regression"), ["file", "status"])
    return result.by_split("rmse", num_features=result.width)


def gini_tree(spark: SparkSession, data_dir: str):
    """The Gini tree of the LIBSVM evaluation, fitted once per application."""
    indexed, _, _ = prepared_features(spark, data_dir)
    return memo(spark, ("svm-gini", data_dir), lambda: fit(indexed, trees.TreeParams(**SVM_TREE)))


def tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``depth, n_nodes, n_leaves, n_train_rows`` of the Gini tree."""
    tree = gini_tree(spark, data_dir)
    data = svm_data(spark, data_dir)
    return data.train.agg(F.count(F.lit(1)).cast("bigint").alias("n_train_rows")).select(
        F.lit(tree.depth).cast("int").alias("depth"),
        F.lit(tree.numNodes).cast("int").alias("n_nodes"),
        F.lit(_leaves(tree)).cast("int").alias("n_leaves"),
        "n_train_rows",
    )


def _leaves(tree) -> int:
    return (int(tree.numNodes) + 1) // 2


def compare_impurities(spark: SparkSession, data_dir: str) -> DataFrame:
    """``impurity, split, accuracy, n_leaves`` for Gini and entropy trees."""
    indexed, _, _ = prepared_features(spark, data_dir)
    fitted = {"gini": gini_tree(spark, data_dir)}
    fitted["entropy"] = fit(indexed, trees.TreeParams(**{**SVM_TREE, "impurity": "entropy"}))
    parts = []
    for impurity, tree in fitted.items():
        acc = metrics.split_metrics(tree.transform(indexed), "classification", label="label_index")
        parts.append(
            acc.filter(F.col("metric") == "accuracy").select(
                F.lit(impurity).alias("impurity"),
                "split",
                F.col("value").alias("accuracy"),
                F.lit(_leaves(tree)).cast("int").alias("n_leaves"),
            )
        )
    return parts[0].unionByName(parts[1])


DEPTHS = (1, 2, 3, 5, 8, 12)
MIN_INSTANCES = (1, 20, 200)


def tune(spark: SparkSession, data_dir: str, depths=DEPTHS, min_instances=MIN_INSTANCES, parallelism: int = 4) -> DataFrame:
    """One Gini tree per (max_depth, min_instances); train and test accuracy.

    Trees are fitted concurrently from a thread pool (Spark schedules the
    jobs side by side) on the feature rows persisted once by
    :func:`featurize`.
    """
    data, _, _ = prepared_features(spark, data_dir)  # persisted once for every tree
    grid = [(d, m) for d in depths for m in min_instances]

    def one(setting):
        d, m = setting
        params = trees.TreeParams(**{**SVM_TREE, "max_depth": d, "min_instances": m})
        tree = fit(data, params)
        acc = metrics.split_metrics(tree.transform(data), "classification", label="label_index")
        vals = {r["split"]: r["value"] for r in acc.filter(F.col("metric") == "accuracy").collect()}
        return (d, m, vals.get("train"), vals.get("test"), int(tree.numNodes))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(one, grid))
    return spark.createDataFrame(
        rows, "max_depth int, min_instances int, train_accuracy double, test_accuracy double, n_nodes int"
    )


def evaluate_with_checkpoints(
    spark: SparkSession, data_dir: str, checkpoint_interval: int = 10, checkpoint_dir: str | None = None
) -> DataFrame:
    """The Gini evaluation with the per-row node cache checkpointed.

    Checkpoints go below ``checkpoint_dir``, by default the session's
    checkpoint folder.  The learned tree is the same as without caching.
    """
    if checkpoint_interval < 1:
        raise ValueError("checkpoint interval must be at least 1")
    own = shared_dir(spark)
    prepared_features(spark, data_dir)  # its tables belong in the session's folder
    params = trees.TreeParams(**SVM_TREE, cache_node_ids=True, checkpoint_interval=checkpoint_interval)
    out = fresh_path(spark, "svm-evaluation")
    if checkpoint_dir is None:
        return evaluate(spark, data_dir, params, out)
    spark.sparkContext.setCheckpointDir(checkpoint_dir)
    try:
        return evaluate(spark, data_dir, params, out)
    finally:
        # Spark adds a folder of its own below the one it is given.
        spark.sparkContext.setCheckpointDir(own.rsplit("/", 1)[0])


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, label_text, n_rows, label_index`` over valid training lines."""
    rows = svm_data(spark, data_dir).train
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    counts = counts.select("label", F.col("label").cast("string").alias("label_text"), "n_rows")
    return ranked(counts, [], [F.col("n_rows").desc(), F.col("label_text").asc()], "label_index")


def slot_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``slot, n_distinct, is_categorical, categories`` for every slot.

    A slot's values include 0 whenever some row omits it.  Only listed
    pairs are exploded (the rows stay sparse), and both counts aggregate
    before shuffling.
    """
    data = svm_data(spark, data_dir)
    rows = data.train
    listed = rows.select(F.explode(F.arrays_zip("indices", "values")).alias("p")).select(
        F.col("p.indices").alias("slot"), F.col("p.values").alias("value")
    )
    n_rows = rows.agg(F.count(F.lit(1)).alias("n"))
    listed_per_slot = listed.groupBy("slot").agg(F.count(F.lit(1)).alias("k"))
    zeros = (
        spark.range(data.width)
        .select(F.col("id").cast("int").alias("slot"))
        .join(listed_per_slot, "slot", "left")
        .crossJoin(n_rows)
        .filter(F.coalesce(F.col("k"), F.lit(0)) < F.col("n"))
        .select("slot", F.lit(0.0).alias("value"))
    )
    pairs = listed.unionByName(zeros).distinct()
    return slot_categories(pairs, data.width, MAX_CATEGORIES)


def feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file, n_rows, min_width, max_width`` over every valid row.

    LIBSVM test lines are checked without the training-width rule, so a
    too-wide file shows here.
    """
    from sylva.sources.points import parse_points

    parts = []
    for name in ("svm_lines", "svm_test_lines"):
        tagged = with_status(read_table(spark, data_dir, name))
        valid = parse_pairs(tagged.filter(F.col("status") == "valid"))
        parts.append(valid.select(F.lit(name).alias("file"), F.col("width").cast("int").alias("width")))
    dense, _ = parse_points(read_table(spark, data_dir, "dense_lines"))
    parts.append(dense.select(F.lit("dense_lines").alias("file"), F.col("_width").cast("int").alias("width")))
    allw = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allw.groupBy("file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min("width").cast("int").alias("min_width"),
        F.max("width").cast("int").alias("max_width"),
    )


def line_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file, status, n_lines`` for the training and test files."""
    data = svm_data(spark, data_dir)
    train = with_status(read_table(spark, data_dir, "svm_lines")).select(
        F.lit("svm_lines").alias("file"), "status"
    )
    test = with_status(read_table(spark, data_dir, "svm_test_lines"), data.width).select(
        F.lit("svm_test_lines").alias("file"), "status"
    )
    return train.unionByName(test).groupBy("file", "status").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))


def holdout(spark: SparkSession, data_dir: str, frac_test: float = 0.2) -> DataFrame:
    """``split, label``: valid lines held out by a hash of their text."""
    rows = svm_data(spark, data_dir).train
    return rows.select(holdout_label(F.col("_text"), frac_test).alias("split"), "label")


def sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 12345) -> DataFrame:
    """Bernoulli sample of the valid training rows."""
    return public_rows(sample_rows(svm_data(spark, data_dir).train, fraction, seed))


def training_rows(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Valid training lines as ``label, size, indices, values``; the others go to ``rejects``."""
    data = svm_data(spark, data_dir)
    write_rejects(data.train_rejected.select("status", "value"), rejects or fresh_path(spark, "svm-rejected"), ["status"])
    return public_rows(data.train)


def test_rows(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Valid test lines at the training width; the others go to ``rejects``."""
    data = svm_data(spark, data_dir)
    write_rejects(data.test_rejected.select("status", "value"), rejects or fresh_path(spark, "svm-rejected"), ["status"])
    return public_rows(data.test)


def streamed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the training lines as a file stream; counts per status."""
    from sylva.session import fresh_path
    from sylva.sources.tables import stream_path
    from sylva.streaming import svm as svm_stream
    from sylva.streaming.common import StreamPaths

    paths = StreamPaths(fresh_path(spark, "svm-stream"))
    return svm_stream.run(spark, stream_path(data_dir, "svm_lines"), paths)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file, status, value``: every LIBSVM line that is not valid, as it was delivered.

    Training lines are judged without a width; test lines also against the
    training width.  This is the quarantine the readers set aside.
    """
    data = svm_data(spark, data_dir)
    train = data.train_rejected.select(F.lit("svm_lines").alias("file"), "status", "value")
    test = data.test_rejected.select(F.lit("svm_test_lines").alias("file"), "status", "value")
    return train.unionByName(test)
