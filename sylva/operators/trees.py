"""Decision trees: fitting, and the learned tree as tables.

Training is Spark ML's distributed tree learner; this module fixes the
parameters the jobs share, persists the training rows for the several
passes the learner makes, and exposes a fitted tree as a node table with
the rule each internal node applies and the training rows each node
covers.

The node table is read from the model's saved node data (one row per node
with its prediction, impurity statistics, row count, gain, children and
split), numbered in pre-order from 0 at the root.  Depth and parent come
from joins along the child links, one per level.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.session import fresh_path

ALGOS = ("classification", "regression")


@dataclass
class TreeParams:
    """Tree settings shared by the jobs.

    ``cache_node_ids`` and ``checkpoint_interval`` change speed and
    recovery only, never the learned tree.
    """

    algo: str = "classification"
    impurity: str | None = None
    max_depth: int = 5
    max_bins: int = 32
    min_instances: int = 1
    min_info_gain: float = 0.0
    seed: int = 12345
    cache_node_ids: bool = False
    checkpoint_interval: int = 10
    extra: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        algo = str(self.algo).lower()
        if algo not in ALGOS:
            raise ValueError(f"algo must be classification or regression, not {self.algo!r}")
        self.algo = algo
        if self.impurity is None:
            self.impurity = "gini" if algo == "classification" else "variance"
        if self.checkpoint_interval < 1 and self.checkpoint_interval != -1:
            raise ValueError("checkpoint interval must be at least 1 (or -1 to disable)")
        if self.max_depth < 0 or self.max_bins < 2 or self.min_instances < 1:
            raise ValueError("max_depth >= 0, max_bins >= 2 and min_instances >= 1 are required")


def estimator(params: TreeParams, label_col: str = "label", features_col: str = "features"):
    """The Spark ML tree estimator for ``params``."""
    common = dict(
        labelCol=label_col,
        featuresCol=features_col,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        minInstancesPerNode=params.min_instances,
        minInfoGain=params.min_info_gain,
        impurity=params.impurity,
        seed=params.seed,
        cacheNodeIds=params.cache_node_ids,
        checkpointInterval=params.checkpoint_interval,
        **params.extra,
    )
    if params.algo == "classification":
        return DecisionTreeClassifier(**common)
    return DecisionTreeRegressor(**common)


def fit_tree(
    train: DataFrame,
    params: TreeParams,
    label_col: str = "label",
    features_col: str = "features",
    persist: bool = True,
):
    """Fit a tree on ``train``.

    The learner reads its input about three times (metadata, split
    candidates, binning) before caching its own binned copy.  With
    ``persist`` the two needed columns are cached for the fit only, which
    pays off when ``train`` is expensive to recompute (parsing, shuffles);
    inputs that are plain scans of a written table should pass ``False``.
    """
    data = train.select(label_col, features_col)
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator(params, label_col, features_col).fit(data)
    finally:
        if persist:
            data.unpersist()


def declare_classes(df: DataFrame, n_classes: int, label_col: str = "label") -> DataFrame:
    """Declare the class count of a raw integer label in column metadata."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(n_classes), "name": label_col}}
    return df.withMetadata(label_col, meta)


def _fmt(x: Column) -> Column:
    """Integral doubles below 1e15 as integers, others in Spark's decimal text."""
    integral = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return F.when(integral, x.cast("bigint").cast("string")).otherwise(x.cast("string"))


def saved_nodes(spark: SparkSession, model) -> DataFrame:
    """The nodes of a fitted tree as the model saves them, numbered in pre-order from 0 at the root."""
    path = fresh_path(spark, "tree")
    model.write().save(path)
    return spark.read.parquet(f"{path}/data").withColumnRenamed("id", "node_id")


def node_table(
    spark: SparkSession,
    model,
    feature_names: list[str],
    label_names: list[str] | None = None,
    category_values: dict[int, dict[float, float]] | None = None,
    thresholds: dict[int, list[float]] | None = None,
) -> DataFrame:
    """The fitted tree as one row per node.

    Columns: ``node_id, parent_id, depth, is_leaf, feature, condition,
    prediction, n_rows, gain``.  ``condition`` is the test that sends a row
    left: ``name <= threshold`` for continuous features and
    ``name in (a,b)`` for categorical ones, with categories shown as the
    raw values given in ``category_values`` (feature index -> category
    index -> value) or as their indices.  Features with ``thresholds`` were given as
    bin numbers; their threshold is shown instead.  With ``label_names`` the
    prediction is the decoded class label; otherwise it is the model's
    number.  Leaves have null feature, condition and gain.
    """
    nodes = saved_nodes(spark, model).select(
        "node_id",
        "prediction",
        "rawCount",
        "gain",
        "leftChild",
        "rightChild",
        F.col("split.featureIndex").alias("feature_index"),
        F.col("split.leftCategoriesOrThreshold").alias("left"),
        F.col("split.numCategories").alias("num_categories"),
    )
    edges = nodes.filter(F.col("leftChild") >= 0).select(
        F.explode(
            F.array(
                F.struct(F.col("leftChild").alias("child"), F.col("node_id").alias("parent")),
                F.struct(F.col("rightChild").alias("child"), F.col("node_id").alias("parent")),
            )
        ).alias("e")
    ).select("e.*")
    level = nodes.filter(F.col("node_id") == 0).select(
        "node_id", F.lit(None).cast("int").alias("parent_id"), F.lit(0).alias("depth")
    )
    levels = [level]
    for d in range(1, int(model.depth) + 1):
        level = level.join(edges, level["node_id"] == edges["parent"]).select(
            F.col("child").alias("node_id"), F.col("parent").alias("parent_id"), F.lit(d).alias("depth")
        )
        levels.append(level)
    placed = reduce(DataFrame.unionByName, levels)

    names = F.array(*[F.lit(n) for n in feature_names])
    is_leaf = F.col("leftChild") < 0
    feature = F.element_at(names, F.col("feature_index") + 1)
    if category_values:
        decode = F.create_map(
            *[
                x
                for fi, m in sorted(category_values.items())
                for x in (
                    F.lit(int(fi)),
                    F.create_map(*[y for k, v in sorted(m.items()) for y in (F.lit(float(k)), F.lit(float(v)))]),
                )
            ]
        )
        shown = F.transform(
            "left",
            lambda c: F.coalesce(F.try_element_at(F.try_element_at(decode, F.col("feature_index")), c), c),
        )
    else:
        shown = F.col("left")
    categorical = F.concat(
        feature, F.lit(" in ("), F.array_join(F.transform(F.array_sort(shown), _fmt), ","), F.lit(")")
    )
    limit = F.col("left")[0]
    for i, values in sorted((thresholds or {}).items()):
        if values:
            value = F.get(F.array(*map(F.lit, values)), F.floor(F.col("left")[0]).cast("int"))
            limit = F.when(F.col("feature_index") == i, value).otherwise(limit)
    continuous = F.concat(feature, F.lit(" <= "), limit.cast("string"))
    condition = F.when(is_leaf, None).when(F.col("num_categories") >= 0, categorical).otherwise(continuous)
    if label_names is not None:
        labels = F.array(*[F.lit(str(x)) for x in label_names])
        prediction = F.element_at(labels, F.col("prediction").cast("int") + 1)
    else:
        prediction = F.col("prediction")
    return nodes.join(placed, "node_id").select(
        F.col("node_id").cast("int").alias("node_id"),
        F.col("parent_id").cast("int").alias("parent_id"),
        F.col("depth").cast("int").alias("depth"),
        is_leaf.alias("is_leaf"),
        F.when(is_leaf, None).otherwise(feature).alias("feature"),
        condition.alias("condition"),
        prediction.alias("prediction"),
        F.col("rawCount").cast("bigint").alias("n_rows"),
        F.when(is_leaf, None).otherwise(F.col("gain")).alias("gain"),
    )


def tree_summary(nodes: DataFrame) -> DataFrame:
    """``depth, n_nodes, n_leaves`` of a node table."""
    return nodes.agg(
        F.coalesce(F.max("depth"), F.lit(0)).cast("int").alias("depth"),
        F.count(F.lit(1)).cast("int").alias("n_nodes"),
        F.count_if("is_leaf").cast("int").alias("n_leaves"),
    )


def category_values_of(vector_indexer_model) -> dict[int, dict[float, float]]:
    """Category index -> raw value, per categorical slot of a VectorIndexer."""
    out: dict[int, dict[float, float]] = {}
    for slot, mapping in vector_indexer_model.categoryMaps.items():
        out[int(slot)] = {float(idx): float(raw) for raw, idx in mapping.items()}
    return out
