"""Risk-warning classification: clean, split, train, score, explain.

Raw risk records hold three categorical feature codes and a risk class,
all as text with dirty cells.  The job keeps one row per record id, turns
cells into integer codes, quarantines records with unusable cells, splits
records by a hash of their id (70% training, 30% held out), indexes the
labels by training frequency, marks feature slots with at most three
distinct values as categorical, trains an entropy tree (depth 5, 32 bins)
and reports decoded predictions, the test error and the learned rules.
The fitted stages are saved so new records can be scored later, in batch
or as a stream, with exactly the training dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions.hashing import md5_bucket
from sylva.functions.encode import libsvm_line
from sylva.functions.numbers import integral_code
from sylva.operators import columns, leaves, metrics, trees
from sylva.operators.indexing import category_index, label_dictionary
from sylva.operators.sinks import write_rejects, write_table, write_text
from sylva.plans.common import memo
from sylva.session import fresh_path
from sylva.sources.tables import RISK_FEATURES, read_table

TRAIN_SHARE = 0.7
MAX_CATEGORIES = 3
RISK_TREE = dict(algo="classification", impurity="entropy", max_depth=5, max_bins=32)


def clean_codes(df: DataFrame, names: list[str]) -> DataFrame:
    """Replace each column in ``names`` by its integer code (null when unusable)."""
    return df.select(*[integral_code(F.col(c)).alias(c) if c in names else F.col(c) for c in df.columns])


def clean_risk_rows(risk_train: DataFrame) -> DataFrame:
    """One row per id: ``id, cat_1, cat_2, cat_3, label`` codes and ``usable``.

    Rows sharing an id are copies, so any one of them stands for the id;
    the de-duplication aggregates on each partition first, which keeps a
    heavily repeated id from landing on a single task.
    """
    cols = RISK_FEATURES + ["label"]
    # Codes first: numbers are grouped by hash, texts would have to be sorted.
    coded = clean_codes(risk_train.select("id", *cols), cols).dropDuplicates(["id"])
    usable = F.lit(True)
    for c in cols:
        usable = usable & F.col(c).isNotNull()
    return coded.withColumn("usable", usable)


def usable_rows(risk_train: DataFrame) -> DataFrame:
    """Usable risk rows, one per id, with ``label_text``, ``split`` and features."""
    rows = clean_risk_rows(risk_train).filter("usable").drop("usable")
    split = F.when(md5_bucket(F.col("id")) < int(TRAIN_SHARE * 10000), "train").otherwise("test")
    return rows.select(
        "id",
        *[F.col(c).cast("double").alias(c) for c in RISK_FEATURES],
        F.col("label").cast("string").alias("label_text"),
        split.alias("split"),
    )


def quarantine(risk_rows: DataFrame, names: list[str]) -> DataFrame:
    """Raw records, one per id, with an unusable cell among ``names``."""
    bad = F.lit(False)
    for c in names:
        bad = bad | integral_code(F.col(c)).isNull()
    return risk_rows.filter(bad).dropDuplicates(["id"])


@dataclass
class RiskFit:
    """A fitted risk classifier and the rows it was fitted and tested on."""

    model: PipelineModel
    labels: list[str]
    category_values: dict
    train: DataFrame
    test: DataFrame
    model_path: str

    @property
    def tree(self):
        return self.model.stages[2]


def fit_risk(spark: SparkSession, risk_train: DataFrame, model_path: str | None = None, overwrite: bool = False) -> RiskFit:
    """Fit the risk classifier and save its scoring stages.

    The label dictionary is fitted on training rows; the feature-slot
    dictionary on all usable rows, so held-out rows never carry an unseen
    category.  The saved ``PipelineModel`` (assembler, slot indexer, tree,
    label decoder) scores tables without a label column.
    """
    rows = usable_rows(risk_train).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw_features")
    slot_model = VectorIndexer(
        inputCol="raw_features", outputCol="features", maxCategories=MAX_CATEGORIES, handleInvalid="keep"
    ).fit(assembler.transform(rows))
    label_model = StringIndexer(
        inputCol="label_text", outputCol="label_index", stringOrderType="frequencyDesc"
    ).fit(train)
    indexed = label_model.transform(slot_model.transform(assembler.transform(train)))
    params = trees.TreeParams(**RISK_TREE)
    # ``rows`` is persisted above; the tree reads it through cheap projections.
    tree = trees.fit_tree(indexed, params, label_col="label_index", persist=False)
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=label_model.labels)
    model = PipelineModel(stages=[assembler, slot_model, tree, decoder])
    path = model_path or fresh_path(spark, "risk-model")
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return RiskFit(
        model=model,
        labels=list(label_model.labels),
        category_values=trees.category_values_of(slot_model),
        train=train,
        test=test,
        model_path=path,
    )


def risk_fit(spark: SparkSession, data_dir: str) -> RiskFit:
    """The risk classifier of the tables in ``data_dir``, fitted once per application."""
    return memo(spark, ("risk", data_dir), lambda: fit_risk(spark, read_table(spark, data_dir, "risk_train")))


def predictions(fit: RiskFit) -> DataFrame:
    """Held-out rows: ``id, label, predicted_label``."""
    return fit.model.transform(fit.test).select(
        "id", F.col("label_text").alias("label"), "predicted_label"
    )


def error_report(fit: RiskFit) -> DataFrame:
    """One row: ``n_test, n_wrong, error, accuracy`` of the held-out rows."""
    return metrics.error_rate(predictions(fit), "label", "predicted_label")


def class_count(fit: RiskFit) -> DataFrame:
    """One row: fitted dictionary size and distinct labels among held-out rows."""
    return fit.test.agg(F.count_distinct("label_text").cast("int").alias("n_classes_test")).select(
        F.lit(len(fit.labels)).cast("int").alias("n_classes_fitted"), "n_classes_test"
    )


def tree_rules(spark: SparkSession, fit: RiskFit) -> DataFrame:
    """The fitted tree as a node table with decoded labels and raw codes."""
    return trees.node_table(
        spark, fit.tree, RISK_FEATURES, label_names=fit.labels, category_values=fit.category_values
    )


def label_index(fit: RiskFit) -> DataFrame:
    """``label, n_rows, label_index`` over the training rows."""
    return label_dictionary(fit.train, F.col("label_text"))


def feature_index(risk_train: DataFrame) -> DataFrame:
    """``slot, value, is_categorical, category_index`` over usable rows."""
    rows = usable_rows(risk_train)
    pairs = rows.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("slot"), F.col(c).alias("value")) for i, c in enumerate(RISK_FEATURES)])).alias("p")
    ).select("p.*").distinct()
    return category_index(pairs, MAX_CATEGORIES)


def row_tokens(risk_train: DataFrame) -> DataFrame:
    """``id, tokens``: the raw cells of each record as stored, column by column."""
    return columns.row_tokens(risk_train, RISK_FEATURES + ["label"], key="id")


def encode_training(risk_train: DataFrame) -> DataFrame:
    """``id, line``: usable records as labelled LIBSVM lines."""
    rows = clean_risk_rows(risk_train).filter("usable")
    return rows.select("id", libsvm_line(F.col("label"), [F.col(c) for c in RISK_FEATURES]).alias("line"))


def clean_preview(risk_preview: DataFrame) -> DataFrame:
    """Preview records (one per id) with usable feature cells, as doubles."""
    coded = clean_codes(risk_preview.select("id", *RISK_FEATURES), RISK_FEATURES).dropDuplicates(["id"])
    ok = F.lit(True)
    for c in RISK_FEATURES:
        ok = ok & F.col(c).isNotNull()
    return coded.filter(ok)


def encode_preview(risk_preview: DataFrame) -> DataFrame:
    """``id, line``: preview records as LIBSVM lines with the placeholder label 0."""
    return clean_preview(risk_preview).select("id", libsvm_line(F.lit(0), [F.col(c) for c in RISK_FEATURES]).alias("line"))


def score_preview(fit_model: PipelineModel, risk_preview: DataFrame) -> DataFrame:
    """``id, predicted_label`` for preview records with usable feature cells.

    A code the slot dictionary never saw is kept apart from the known
    categories and follows the right branch of every categorical split.
    """
    rows = clean_preview(risk_preview).select("id", *[F.col(c).cast("double").alias(c) for c in RISK_FEATURES])
    return fit_model.transform(rows).select("id", "predicted_label")


def explain_preview(spark: SparkSession, fit: RiskFit, risk_preview: DataFrame) -> DataFrame:
    """``id, predicted_label, leaf_id, reasons``: the rules that led to each prediction, from the root down."""
    rows = clean_preview(risk_preview).select("id", *[F.col(c).cast("double").alias(c) for c in RISK_FEATURES])
    reasons = leaves.leaf_reasons(tree_rules(spark, fit))
    scored = leaves.with_leaf(fit.model, fit.tree, rows)
    return scored.join(F.broadcast(reasons), "leaf").select("id", "predicted_label", "leaf_id", "reasons")


def class_probabilities(fit: RiskFit) -> DataFrame:
    """Held-out records with each class's share of their leaf's training rows.

    ``band`` is the tenth that the predicted class's share falls in, and ``band_share`` the share of held-out
    records with the same predicted class and band.
    """
    order = sorted(range(len(fit.labels)), key=lambda i: int(fit.labels[i]))
    counts = vector_to_array("rawPrediction")  # training rows of the leaf by class
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    own = F.element_at(counts, F.col("prediction").cast("int") + 1)
    found = fit.model.transform(fit.test).select(
        "id", F.col("label_text").alias("label"), "predicted_label",
        F.array(*[F.lit(fit.labels[i]) for i in order]).alias("classes"),
        F.array(*[counts[i] / total for i in order]).alias("probabilities"),
        F.least(F.floor(own * 10 / total), F.lit(9)).cast("int").alias("band"),
    )
    bands = found.groupBy("predicted_label", "band").agg(F.count(F.lit(1)).alias("n"))
    shares = bands.select("predicted_label", "band", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("band_share"))
    return found.join(F.broadcast(shares), ["predicted_label", "band"]).select(
        "id", "label", "predicted_label", "classes", "probabilities", "band", "band_share"
    )


def write_libsvm(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write the ``line`` column as a text folder."""
    write_text(lines.select("line"), path, overwrite)


# Reports over the risk tables of a data folder --------------------------


def risk_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, label, predicted_label`` of the held-out records."""
    return predictions(risk_fit(spark, data_dir))


def classify_risk_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the job, write its quarantine, error, rules and predictions, return predictions."""
    out = out_dir or fresh_path(spark, "classify-risk")
    fit = risk_fit(spark, data_dir)
    train = read_table(spark, data_dir, "risk_train")
    write_rejects(quarantine(train, RISK_FEATURES + ["label"]), f"{out}/quarantine")
    write_table(error_report(fit), f"{out}/test_error")
    write_table(tree_rules(spark, fit), f"{out}/rules")
    found = predictions(fit)
    write_table(found, f"{out}/predictions")
    return spark.read.schema(found.schema).parquet(f"{out}/predictions")


def preview_predictions(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Score new records with the saved classifier; unusable ones go to ``rejects``."""
    fit = risk_fit(spark, data_dir)
    model = PipelineModel.load(fit.model_path)
    preview = read_table(spark, data_dir, "risk_preview")
    write_rejects(quarantine(preview, RISK_FEATURES), rejects or fresh_path(spark, "preview-rejected"))
    return score_preview(model, preview)


def explained_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """New records with the tree rules behind their predicted class."""
    return explain_preview(spark, risk_fit(spark, data_dir), read_table(spark, data_dir, "risk_preview"))


def held_out_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of the held-out records."""
    return class_probabilities(risk_fit(spark, data_dir))


def risk_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the risk classifier: wrong held-out rows over all held-out rows."""
    return error_report(risk_fit(spark, data_dir))


def risk_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes in the fitted label dictionary and among held-out rows."""
    return class_count(risk_fit(spark, data_dir))


def risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk tree as one row per node, with decoded labels and raw codes."""
    return tree_rules(spark, risk_fit(spark, data_dir))


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, node count and leaf count of the risk tree."""
    return trees.tree_summary(risk_rules(spark, data_dir))


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label dictionary of the training split, most frequent label first."""
    return label_index(risk_fit(spark, data_dir))


def risk_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feature slots are categorical (at most three values) and their value indices."""
    return feature_index(read_table(spark, data_dir, "risk_train"))


def risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw risk records cleaned to integer codes, one per id, with a usable flag."""
    return clean_risk_rows(read_table(spark, data_dir, "risk_train"))


def risk_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw risk record as the array of its cells."""
    return row_tokens(read_table(spark, data_dir, "risk_train"))


def risk_libsvm(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Encode usable records as LIBSVM lines, write them, return ``id, line``."""
    lines = encode_training(read_table(spark, data_dir, "risk_train"))
    write_libsvm(lines, path or fresh_path(spark, "risk-libsvm"))
    return lines


def preview_libsvm(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Encode preview records as LIBSVM lines; write ``id`` and line side by side."""
    lines = encode_preview(read_table(spark, data_dir, "risk_preview"))
    out = path or fresh_path(spark, "preview-libsvm")
    write_text(lines.select(F.concat(F.col("id").cast("string"), F.lit("\t"), F.col("line")).alias("value")), out)
    return lines


def libsvm_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Encode usable records, write and re-read the lines, and compare.

    Lines are stored as ``id<TAB>line`` text, read back, parsed by the
    LIBSVM line rules at width 3 and joined to the cleaned rows by id.
    """
    from sylva.sources.libsvm import read_svm_lines

    source = clean_risk_rows(read_table(spark, data_dir, "risk_train")).filter("usable")
    lines = source.select("id", libsvm_line(F.col("label"), [F.col(c) for c in RISK_FEATURES]).alias("line"))
    out = path or fresh_path(spark, "risk-roundtrip")
    write_text(lines.select(F.concat(F.col("id").cast("string"), F.lit("\t"), F.col("line")).alias("value")), out)
    back = spark.read.text(out).select(
        F.substring_index("value", "\t", 1).cast("bigint").alias("id"),
        F.substring_index("value", "\t", -1).alias("value"),
    )
    parsed, _, _ = read_svm_lines(back, 3, keep=["id"])
    read_back = parsed.select("id", "label", "indices", "values")
    expected = source.select(
        "id",
        F.col("label").cast("double").alias("e_label"),
        F.array(*[F.lit(i) for i in range(len(RISK_FEATURES))]).alias("e_indices"),
        F.array(*[F.col(c).cast("double") for c in RISK_FEATURES]).alias("e_values"),
    )
    joined = expected.join(read_back, "id", "full_outer")
    differ = ~(
        F.col("label").eqNullSafe(F.col("e_label"))
        & F.col("indices").eqNullSafe(F.col("e_indices"))
        & F.col("values").eqNullSafe(F.col("e_values"))
    )
    return joined.agg(
        F.count(F.col("e_label")).cast("bigint").alias("n_rows"),
        F.count(F.col("label")).cast("bigint").alias("n_read"),
        F.count_if(differ).cast("bigint").alias("n_mismatch"),
    )


def streamed_preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the preview table as a file stream with the saved classifier."""
    from sylva.sources.tables import stream_path
    from sylva.streaming import risk as risk_stream
    from sylva.streaming.common import StreamPaths

    fit = risk_fit(spark, data_dir)
    paths = StreamPaths(fresh_path(spark, "preview-stream"))
    return risk_stream.run(spark, stream_path(data_dir, "risk_preview"), fit.model_path, paths)


def streamed_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per day of arrival and predicted class, counted as the preview table streams in."""
    from sylva.sources.tables import stream_path
    from sylva.streaming import risk as risk_stream
    from sylva.streaming.common import StreamPaths, drain

    fit = risk_fit(spark, data_dir)
    paths = StreamPaths(fresh_path(spark, "daily-counts"))
    drain(risk_stream.start_daily_counts(spark, stream_path(data_dir, "risk_preview"), fit.model_path, paths))
    return risk_stream.daily_counts(spark, paths)


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, bad_cells``: records left out of training, one per id, with the unusable cells.

    A cell is unusable when its trimmed text is not an integral number
    (null included); ``bad_cells`` names those columns in table order.
    """
    cols = RISK_FEATURES + ["label"]
    rows = read_table(spark, data_dir, "risk_train")
    flags = [F.when(integral_code(F.col(c)).isNull(), F.lit(c)) for c in cols]
    tagged = rows.select("id", F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("bad_cells"))
    return tagged.filter(F.size("bad_cells") > 0).dropDuplicates(["id"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feature, importance`` of the risk tree: each slot's share of the total gain."""
    fit = risk_fit(spark, data_dir)
    weights = fit.tree.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(f, float(w)) for f, w in zip(RISK_FEATURES, weights)], "feature string, importance double"
    )
