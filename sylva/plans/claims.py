"""Insurance-claims regression: prepare wide tables, train, score, explain.

Training claims carry 116 categorical columns, 14 continuous ones and the
claim cost ``loss``; new claims lack the cost.  The preparation job

1. fits one level dictionary per categorical column on the bag union of
   raw training and new claims (before any cleaning, repeats counted), so
   every level a new claim carries has an index;
2. drops rows with a null or NaN anywhere, counting them per split;
3. splits training claims 75/25 into ``train`` and ``validation`` by a hash
   of the claim id (all rows of an id fall together), and marks new
   claims ``test``;
4. builds the feature list from the table's columns: categorical columns
   (prefix ``cat``) become ``idx_<name>`` level indices, the rest keep
   their name; the id, the target and five columns with too many levels
   for the tree's bins are left out;
5. writes each split as header-less CSV lines of flat columns.

A regression tree (variance, depth 5) is then fitted on the
``train`` rows; categorical columns stay categorical however many levels they
have.  It is evaluated on ``train`` and ``validation``; it predicts
the cost of new claims.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.hashing import md5_bucket
from sylva.operators import categories, deliveries, duplicates, leaves, metrics, missing, trees
from sylva.operators.bins import quantile_thresholds
from sylva.operators.coding import FeatureCoding, coded_vector, fit_coding
from sylva.operators.duplicates import row_fingerprint
from sylva.operators.splits import sample_by_key
from sylva.operators.sinks import write_text
from sylva.plans.common import memo
from sylva.session import fresh_path
from sylva.sources.exchange import read_csv
from sylva.sources.tables import (
    CLAIM_CATEGORICAL,
    CLAIM_CONTINUOUS,
    CLAIM_DROPPED,
    CLAIM_TARGET,
    CLAIM_TEST_SCHEMA,
    CLAIM_TRAIN_SCHEMA,
    read_table,
    table_path,
)

TRAIN_SHARE = 0.75
#: Rows in a file of prepared claims; each file can be read by a task of its own.
ROWS_PER_FILE = 20_000
CLAIMS_TREE = dict(algo="regression", impurity="variance", max_depth=5, max_bins=32)


def feature_columns(
    columns: list[str],
    exclude: tuple[str, ...] = ("id", CLAIM_TARGET),
    dropped: tuple[str, ...] = tuple(CLAIM_DROPPED),
    cat_prefix: str = "cat",
) -> list[tuple[str, str, bool]]:
    """Ordered ``(source_column, feature, is_categorical)`` of the model.

    Keeps table order; categorical columns are recognised by prefix and
    named ``idx_<column>``.
    """
    out = []
    for c in columns:
        if c in exclude or c in dropped:
            continue
        is_cat = c.startswith(cat_prefix)
        out.append((c, f"idx_{c}" if is_cat else c, is_cat))
    return out


def feature_table(spark: SparkSession, claim_train: DataFrame) -> DataFrame:
    """``position, source_column, feature, is_categorical`` from the schema."""
    rows = [(i, s, f, c) for i, (s, f, c) in enumerate(feature_columns(claim_train.columns))]
    return spark.createDataFrame(
        rows, "position int, source_column string, feature string, is_categorical boolean"
    )


def split_column() -> F.Column:
    return F.when(md5_bucket(F.col("id")) < int(TRAIN_SHARE * 10000), "train").otherwise("validation")


def tagged_rows(claim_train: DataFrame, claim_test: DataFrame) -> DataFrame:
    """Both tables in one shape with ``split`` and a ``complete`` flag."""
    shared = [c for c in claim_test.columns]
    train = claim_train.select(
        *shared,
        F.col(CLAIM_TARGET).alias("label"),
        split_column().alias("split"),
        (~missing.incomplete(claim_train)).alias("complete"),
    )
    test = claim_test.select(
        *shared,
        F.lit(None).cast("double").alias("label"),
        F.lit("test").alias("split"),
        (~missing.incomplete(claim_test)).alias("complete"),
    )
    return train.unionByName(test)


def split_counts(claim_train: DataFrame, claim_test: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """``split, n_rows, n_kept, n_dropped`` before and after dropping incomplete rows.

    ``kept`` holds the complete rows where they are written already; of the tables only ids are read then.
    """
    rows = tagged_rows(claim_train, claim_test)
    if kept is not None:
        rows = rows.select("split", F.lit(False).alias("complete"), F.lit(1).alias("n")).unionByName(
            kept.select("split", F.lit(True).alias("complete"), F.lit(0).alias("n"))
        )
    agg = rows.groupBy("split").agg(
        (F.count(F.lit(1)) if kept is None else F.sum("n")).cast("bigint").alias("n_rows"),
        F.count_if("complete").cast("bigint").alias("n_kept"),
    )
    return agg.withColumn("n_dropped", F.col("n_rows") - F.col("n_kept"))


@dataclass
class PreparedClaims:
    """Prepared claim rows and the dictionaries that produced them.

    ``rows`` is a table written once to the shared folder: training,
    evaluation, scoring and export all read its four narrow columns instead
    of re-deriving 125 features from 132 raw columns, and a lost executor
    re-reads it instead of recomputing the dictionaries.
    """

    rows: DataFrame  # id, split, label, features (array<double>)
    dictionary: DataFrame
    indexer: PipelineModel
    features: list[str]
    categorical: list[str]
    level_counts: dict[str, int]


def prepare(
    spark: SparkSession, claim_train: DataFrame, claim_test: DataFrame, path: str | None = None
) -> PreparedClaims:
    """Clean, split and index both claim tables (see module docstring).

    The prepared rows are written as Parquet to ``path`` (default: a new
    folder below the shared checkpoint folder) and read back.
    """
    spec = feature_columns(claim_train.columns)
    kept_cats = [s for s, _, c in spec if c]
    dictionary = categories.dictionary([claim_train, claim_test], CLAIM_CATEGORICAL)
    indexer, levels = categories.fit_indexer([claim_train, claim_test], kept_cats, output_prefix="idx_")
    rows = tagged_rows(missing.drop_incomplete(claim_train), missing.drop_incomplete(claim_test))
    features = [f for _, f, _ in spec]
    out = path or fresh_path(spark, "claims-prepared")
    # Wide scans of few, large row groups come out in few partitions; files of
    # bounded length let every later pass run in parallel without a shuffle.
    rows = rows.select("id", "split", "label", *[s for s, _, _ in spec])
    categories.with_feature_array(rows, [s for s, _, _ in spec], levels).write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(out)
    counts = {c: len(levels[c]) for c in kept_cats}
    return PreparedClaims(
        rows=spark.read.parquet(out),
        dictionary=dictionary,
        indexer=indexer,
        features=features,
        categorical=[f"idx_{c}" for c in kept_cats],
        level_counts=counts,
    )


def prepare_csv(spark: SparkSession, train_path: str, test_path: str) -> PreparedClaims:
    """Prepare claims delivered as CSV files with a header; see :mod:`sylva.sources.exchange`.

    The files are parsed once, into typed copies below the shared folder that the preparation's passes read.
    """
    tables = []
    for path, schema in ((train_path, CLAIM_TRAIN_SCHEMA), (test_path, CLAIM_TEST_SCHEMA)):
        copy = fresh_path(spark, "claims-parsed")
        read_csv(spark, path, schema).write.parquet(copy)
        tables.append(spark.read.schema(schema).parquet(copy))
    return prepare(spark, *tables)


def prepared(spark: SparkSession, data_dir: str) -> PreparedClaims:
    """Prepared claims of ``data_dir``, built once per application."""
    return memo(
        spark,
        ("claims-prepared", data_dir),
        lambda: prepare(spark, read_table(spark, data_dir, "claim_train"), read_table(spark, data_dir, "claim_test")),
    )


def write_outputs(
    prep: PreparedClaims, claim_train: DataFrame, claim_test: DataFrame, out_dir: str, overwrite: bool = False
) -> None:
    """Write what the preparation hands on.

    These are ``out_dir/csv`` (one header-less CSV folder per split),
    ``out_dir/split_counts`` (rows kept and dropped per split) and
    ``out_dir/dictionary`` (level indices per column); an existing path
    fails unless ``overwrite``.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    split_counts(claim_train, claim_test, prep.rows).write.mode(mode).parquet(f"{out_dir}/split_counts")
    prep.dictionary.write.mode(mode).parquet(f"{out_dir}/dictionary")
    export_csv(prep, f"{out_dir}/csv", overwrite)


def prepare_job(
    spark: SparkSession, claim_train: DataFrame, claim_test: DataFrame, out_dir: str, overwrite: bool = False
) -> PreparedClaims:
    """Prepare both tables and write the outputs below ``out_dir``."""
    prep = prepare(spark, claim_train, claim_test)
    write_outputs(prep, claim_train, claim_test, out_dir, overwrite)
    return prep


def csv_lines(prep: PreparedClaims) -> DataFrame:
    """``split, line``: id, label (empty for new claims) and features, comma-separated."""
    line = F.concat_ws(
        ",",
        F.col("id").cast("string"),
        F.coalesce(F.col("label").cast("string"), F.lit("")),
        F.array_join(F.col("features").cast("array<string>"), ","),
    )
    return prep.rows.select("split", line.alias("line"))


def export_csv(prep: PreparedClaims, path: str, overwrite: bool = False) -> None:
    """Write one folder of header-less CSV lines per split (``split=<name>``)."""
    write_text(csv_lines(prep).select("split", F.col("line").alias("value")), path, overwrite, ["split"])


@dataclass
class ClaimsFit:
    """The loss tree and the training and validation rows as it reads them.

    ``rows`` has ``id, split, label`` and the feature vector.  It is written once: the learner
    reads its rows several times.  New claims are read once, so they are coded when they are scored.
    """

    model: object
    rows: DataFrame
    coding: FeatureCoding


def coded_rows(spark: SparkSession, rows: DataFrame, coding: FeatureCoding, *columns: Column | str) -> DataFrame:
    """``columns`` and the coded feature vector of prepared ``rows``, written and read back."""
    path = fresh_path(spark, "claims-vectors")
    rows.select(*columns, coded_vector(coding)).write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return spark.read.parquet(path)


def fit_regressor(spark: SparkSession, prep: PreparedClaims) -> ClaimsFit:
    """Fit the variance tree on the ``train`` rows of the prepared claims.

    Without any complete training row there is nothing to learn: the fit
    holds no model and the reports below return zero counts, null metrics
    and empty tables.
    """
    coding = fit_coding(prep.rows.filter(F.col("split") == "train"), prep.features, prep.categorical, CLAIMS_TREE["max_bins"])
    rows = coded_rows(spark, prep.rows.filter(F.col("split") != "test"), coding, "id", "split", "label")
    train = rows.filter(F.col("split") == "train")
    if train.isEmpty():
        return ClaimsFit(model=None, rows=rows, coding=coding)
    params = trees.TreeParams(**{**CLAIMS_TREE, "max_bins": coding.bins(CLAIMS_TREE["max_bins"])})
    return ClaimsFit(model=trees.fit_tree(train, params, persist=False), rows=rows, coding=coding)


def claims_fit(spark: SparkSession, data_dir: str) -> ClaimsFit:
    """The claim loss tree of ``data_dir``, fitted once per application."""
    return memo(spark, ("claims-fit", data_dir), lambda: fit_regressor(spark, prepared(spark, data_dir)))


def evaluate(fit: ClaimsFit) -> DataFrame:
    """``split, metric, value``: rows and RMSE for ``train`` and ``validation``."""
    if fit.model is None:
        spark = fit.rows.sparkSession
        return spark.createDataFrame(
            [(sp, "rows", 0.0) for sp in ("train", "validation")] + [(sp, "rmse", None) for sp in ("train", "validation")],
            "split string, metric string, value double",
        )
    return metrics.split_metrics(fit.model.transform(fit.rows), "regression")


def score_new(prep: PreparedClaims, fit: ClaimsFit) -> DataFrame:
    """``id, predicted_loss`` per distinct prepared new-claim row.

    Every row is scored where it lies (the model ships with the task), and
    only then are repeats removed on ``(id, row fingerprint)``, so the
    shuffle carries a few numbers per row instead of 125 features.
    """
    test = prep.rows.filter(F.col("split") == "test")
    if fit.model is None:
        return test.select("id", F.lit(None).cast("double").alias("predicted_loss")).limit(0)
    coded = test.select("id", *row_fingerprint(test, ["id", "features"]), coded_vector(fit.coding))
    scored = fit.model.transform(coded).select("id", "_fp1", "_fp2", F.col("prediction").alias("predicted_loss"))
    return scored.dropDuplicates(["id", "_fp1", "_fp2"]).select("id", "predicted_loss")


def tree_rules(spark: SparkSession, fit: ClaimsFit, prep: PreparedClaims) -> DataFrame:
    """The claim loss tree as a node table named by feature (empty without a tree)."""
    if fit.model is None:
        return spark.createDataFrame(
            [],
            "node_id int, parent_id int, depth int, is_leaf boolean, feature string, condition string, "
            "prediction double, n_rows bigint, gain double",
        )
    # Conditions name levels by their index in the dictionary.
    shown = {i: dict(enumerate(own)) for i, own in fit.coding.levels.items() if own}
    return trees.node_table(spark, fit.model, prep.features, category_values=shown, thresholds=fit.coding.thresholds)


def leaf_calibration(spark: SparkSession, fit: ClaimsFit) -> DataFrame:
    """Predicted against actual loss of validation claims, for every leaf of the loss tree.

    Errors are summed as they are read, so a leaf that holds most rows costs one row per task.
    """
    schema = "node_id int, predicted_loss double, n_rows bigint, mean_loss double, rmse double"
    if fit.model is None:
        return spark.createDataFrame([], schema)
    nodes = trees.saved_nodes(spark, fit.model).where("leftChild < 0").select("node_id", "prediction").orderBy("node_id").collect()
    numbered = [(i, node.node_id, node.prediction) for i, node in enumerate(nodes)]
    each = spark.createDataFrame(numbered, "leaf int, node_id int, predicted_loss double")
    scored = leaves.with_leaf(fit.model, fit.model, fit.rows.filter(F.col("split") == "validation"))
    reached = scored.groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("label").alias("mean_loss"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse"),
    )
    return each.join(reached, "leaf", "left").select(
        "node_id", "predicted_loss", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "mean_loss", "rmse"
    )


def cross_validate(
    spark: SparkSession, prep: PreparedClaims, depths: list[int], node_sizes: list[int], folds: int = 3
) -> DataFrame:
    """Mean RMSE over ``folds`` of the loss tree for each depth and least number of rows per child.

    For each fold and node size one tree is grown to the greatest depth; cut at the smaller ones, it
    gives their predictions in the same pass.  A fold without rows, or without any to learn from, is left out.
    The setting with the least error is ``chosen``; between equals the shallower tree, then the larger nodes.
    """
    rows = prep.rows.filter(F.col("split") == "train").select("label", "features", (md5_bucket(F.col("id")) % folds).alias("fold"))
    sizes = {row.fold: row["count"] for row in rows.groupBy("fold").count().collect()}
    errors: dict[tuple[int, int], list[float]] = {(d, n): [] for d in depths for n in node_sizes}
    scored_rows = 0
    for fold, held in sizes.items():
        if held == sum(sizes.values()):
            continue
        scored_rows += held
        coding = fit_coding(rows.filter(F.col("fold") != fold), prep.features, prep.categorical, CLAIMS_TREE["max_bins"])
        vectors = coded_rows(spark, rows, coding, "label", "fold")
        scored = vectors.filter(F.col("fold") == fold)
        for n in node_sizes:
            params = {**CLAIMS_TREE, "max_bins": coding.bins(CLAIMS_TREE["max_bins"]), "max_depth": max(depths), "min_instances": n}
            tree = trees.fit_tree(vectors.filter(F.col("fold") != fold), trees.TreeParams(**params), persist=False)
            cut = leaves.leaf_predictions(spark, tree, depths).withColumnRenamed("predictions", f"cut_{n}")
            scored = leaves.with_leaf(tree, tree, scored).drop("prediction").join(F.broadcast(cut), "leaf").drop("leaf")
        found = scored.agg(*[
            F.sqrt(F.avg(F.pow(F.col("label") - F.col(f"cut_{n}")[i], 2))).alias(f"{d}_{n}")
            for i, d in enumerate(depths) for n in node_sizes
        ]).first()
        for d, n in errors:
            errors[d, n].append(found[f"{d}_{n}"])
    means = {setting: sum(own) / len(own) if own else None for setting, own in errors.items()}
    least = min((mean for mean in means.values() if mean is not None), default=None)
    best = [setting for setting, mean in means.items() if least is not None and mean <= least * (1 + 1e-9)]
    chosen = min(best, key=lambda setting: (setting[0], -setting[1]), default=None)
    return spark.createDataFrame(
        [(*setting, scored_rows, mean, setting == chosen) for setting, mean in means.items()],
        "max_depth int, min_instances int, n_rows bigint, mean_rmse double, chosen boolean",
    )


# Reports over the claim tables of a data folder -------------------------


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "claim_train": read_table(spark, data_dir, "claim_train"),
        "claim_test": read_table(spark, data_dir, "claim_test"),
    }


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete rows per claims table."""
    return missing.null_report(_tables(spark, data_dir))


def null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN cells per column of both claims tables."""
    return missing.null_columns(_tables(spark, data_dir))


def complete_training_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, loss`` of every complete training claim, repeats kept."""
    return missing.drop_incomplete(read_table(spark, data_dir, "claim_train")).select("id", "loss")


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact level counts per categorical column, against the bin limit."""
    t = _tables(spark, data_dir)
    card = categories.cardinality(list(t.values()), CLAIM_CATEGORICAL)
    return card.select(
        "column_name",
        "n_levels",
        (F.col("n_levels") > CLAIMS_TREE["max_bins"]).alias("over_bins"),
        F.col("column_name").isin(CLAIM_DROPPED).alias("listed"),
    )


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated level counts per categorical column (HyperLogLog++, 1% error)."""
    t = _tables(spark, data_dir)
    est = categories.approx_cardinality(list(t.values()), CLAIM_CATEGORICAL)
    return est.withColumn("over_bins", F.col("n_levels_estimate") > CLAIMS_TREE["max_bins"])


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-to-index dictionary of every categorical column (train plus test)."""
    t = _tables(spark, data_dir)
    return categories.dictionary(list(t.values()), CLAIM_CATEGORICAL)


def extended_dictionaries(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Dictionaries of the training claims, extended by the levels of new claims without changing an index.

    They are saved below ``path``, where later deliveries can be added.
    """
    path = path or fresh_path(spark, "claim-dictionaries")
    for number, rows in enumerate(_tables(spark, data_dir).values(), 1):
        deliveries.add_delivery(rows, CLAIM_CATEGORICAL, path, number)
    return deliveries.dictionaries(spark, path)


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered feature list of the claims model."""
    return feature_table(spark, spark.read.parquet(table_path(data_dir, "claim_train")))


def sample_training_claims(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """A repeatable keyed sample of training claims: ``id, loss``."""
    return sample_by_key(read_table(spark, data_dir, "claim_train"), F.col("id"), fraction).select("id", "loss")


def split_training_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, split`` of every training claim."""
    return read_table(spark, data_dir, "claim_train").select("id", split_column().alias("split"))


def claim_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, kept rows and dropped incomplete rows per split of the preparation."""
    t = _tables(spark, data_dir)
    return split_counts(t["claim_train"], t["claim_test"])


def repeated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on more than one row, per table, with their distinct versions."""
    parts = [
        duplicates.repeated_keys(df, "id").select(F.lit(name).alias("table_name"), "*")
        for name, df in _tables(spark, data_dir).items()
    ]
    return parts[0].unionByName(parts[1])


def unseen_test_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of new claims that no training claim carries."""
    t = _tables(spark, data_dir)
    return categories.unseen_levels(t["claim_test"], t["claim_train"], CLAIM_CATEGORICAL)


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` training claims in a repeatable order (a top-n, no full sort)."""
    df = read_table(spark, data_dir, "claim_train")
    order = [F.col("id").asc(), F.col("loss").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in df.columns if c not in ("id", "loss")]
    return df.orderBy(*order).limit(n).select("id", "cat1", "cont1", "loss")


def continuous_bins(spark: SparkSession, data_dir: str, n_bins: int = 32) -> DataFrame:
    """Candidate thresholds of each continuous feature over complete rows.

    Completeness needs every column of a row, the thresholds only the 14
    continuous ones: the complete rows' continuous columns are written once
    to the shared folder, and the sketch pass and the exact pass for
    low-cardinality columns both read that narrow copy.
    """
    rows = missing.drop_incomplete(read_table(spark, data_dir, "claim_train"))
    path = fresh_path(spark, "claims-continuous")
    rows.select(*CLAIM_CONTINUOUS).write.parquet(path)
    return quantile_thresholds(spark.read.parquet(path), CLAIM_CONTINUOUS, n_bins)


def prepared_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """``id, split, label, features`` of both tables, ready for training.

    Also writes the splits as CSV, the rows kept and dropped, and the dictionary.
    """
    prep = prepared(spark, data_dir)
    write_outputs(prep, **_tables(spark, data_dir), out_dir=out_dir or fresh_path(spark, "claims-outputs"), overwrite=overwrite)
    return prep.rows


def exported_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the prepared splits as CSV folders and return ``split, line`` as written."""
    out = path or fresh_path(spark, "claims-csv")
    export_csv(prepared(spark, data_dir), out)
    back = spark.read.text(out)
    if "split" not in back.columns:  # nothing kept, so no split folder was written
        return spark.createDataFrame([], "split string, line string")
    return back.select("split", F.col("value").alias("line"))


def loss_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and RMSE of the claim loss tree on training and validation rows."""
    return evaluate(claims_fit(spark, data_dir))


def predicted_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, predicted_loss`` of every distinct prepared new claim."""
    return score_new(prepared(spark, data_dir), claims_fit(spark, data_dir))


def calibrated_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual loss of validation claims in each leaf of the loss tree."""
    return leaf_calibration(spark, claims_fit(spark, data_dir))


def depth_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose depth and node size of the loss tree by cross-validation on training claims."""
    return cross_validate(spark, prepared(spark, data_dir), depths=[0, 3, 5, 8], node_sizes=[1, 20, 200])


def loss_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claim loss tree as a node table."""
    return tree_rules(spark, claims_fit(spark, data_dir), prepared(spark, data_dir))


def streamed_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare new claims as a file stream with the batch-fitted dictionaries."""
    from sylva.session import fresh_path
    from sylva.sources.tables import stream_path
    from sylva.streaming import claims as claims_stream
    from sylva.streaming.common import StreamPaths

    prep = prepared(spark, data_dir)
    paths = StreamPaths(fresh_path(spark, "claims-stream"))
    return claims_stream.run(spark, stream_path(data_dir, "claim_test"), prep.indexer, prep.features, paths)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feature, importance`` of the claim loss tree, summing to 1.

    Importance is the tree's total variance reduction per feature,
    weighted by the rows each split covers, as Spark ML computes it.
    """
    fit = claims_fit(spark, data_dir)
    prep = prepared(spark, data_dir)
    if fit.model is None:
        return spark.createDataFrame([], "feature string, importance double")
    weights = fit.model.featureImportances.toArray().tolist()
    rows = [(f, float(w)) for f, w in zip(prep.features, weights)]
    return spark.createDataFrame(rows, "feature string, importance double")


def level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical column and level: share among training and new claims.

    ``train_share`` and ``test_share`` are the level's share of non-null
    cells in each table, ``share_diff`` their difference; levels missing
    from one table have share 0 there.  Large differences flag drift
    before new claims are scored with dictionaries fitted on old ones.
    """
    t = _tables(spark, data_dir)
    parts = []
    for name, df in t.items():
        counts = categories.level_counts([df], CLAIM_CATEGORICAL).withColumn("table_name", F.lit(name))
        parts.append(counts)
    counts = parts[0].unionByName(parts[1])
    totals = counts.groupBy("table_name", "column_name").agg(F.sum("n_rows").alias("total"))
    shares = counts.join(F.broadcast(totals), ["table_name", "column_name"]).select(
        "table_name", "column_name", "level", (F.col("n_rows") / F.col("total")).alias("share")
    )
    wide = shares.groupBy("column_name", "level").pivot("table_name", ["claim_train", "claim_test"]).agg(F.first("share"))
    return wide.select(
        "column_name",
        "level",
        F.coalesce(F.col("claim_train"), F.lit(0.0)).alias("train_share"),
        F.coalesce(F.col("claim_test"), F.lit(0.0)).alias("test_share"),
    ).withColumn("share_diff", F.col("test_share") - F.col("train_share"))
