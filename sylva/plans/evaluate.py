"""Configurable train-and-evaluate: one pipeline for either kind of tree.

``fit_pipeline`` chains a label indexer (classification only), a feature
slot indexer (slots with at most ``max_categories`` values become
categorical) and the tree, and fits them as one ``Pipeline``.
``train_and_evaluate`` fits it on training rows and reports row counts and
accuracy or RMSE on both the training and the test rows in one scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.operators import metrics, trees
from sylva.operators.sinks import write_rejects, write_table


@dataclass
class Evaluation:
    """A fitted pipeline, its ``split, metric, value`` rows and the lines left out.

    Without training rows there is no model, and ``metrics`` only counts rows.
    """

    metrics: DataFrame
    rejected: DataFrame
    model: PipelineModel | None
    #: The features of a row, where the lines tell.
    width: int | None = None

    @property
    def n_classes(self) -> int:
        """Classes among the training rows of a classification."""
        return len(self.model.stages[0].labels) if self.model else 0

    def by_split(self, metric: str, **more: int) -> DataFrame:
        """One row for ``train`` and ``test``, even if empty: rows, ``more`` values, ``metric`` and the tree's size."""
        found = {(row.split, row.metric): row.value for row in self.metrics.collect()}
        size = (self.model.stages[-1].depth, self.model.stages[-1].numNodes) if self.model else (None, None)
        rows = [(split, int(found.get((split, "rows"), 0)), *more.values(), found.get((split, metric)), *size) for split in ("train", "test")]
        counts = "".join(f"{name} int, " for name in more)
        return self.metrics.sparkSession.createDataFrame(rows, f"split string, n_rows long, {counts}{metric} double, depth int, n_nodes int")

    def write_side_tables(self, out_dir: str, by: list[str] | None = None) -> None:
        """Write rejected lines with their number (for each ``by``), and the tree's size."""
        write_rejects(self.rejected, f"{out_dir}/rejected", by)
        size = [(self.model.stages[-1].depth, self.model.stages[-1].numNodes)] if self.model else []
        size = self.metrics.sparkSession.createDataFrame(size, "depth int, n_nodes int")
        write_table(size, f"{out_dir}/tree")


def fit_pipeline(
    train: DataFrame,
    params: trees.TreeParams,
    max_categories: int = 10,
    label_col: str = "label",
    features_col: str = "features",
) -> PipelineModel:
    """Fit label indexer, slot indexer and tree on ``train``."""
    stages = []
    label = label_col
    if params.algo == "classification":
        stages.append(
            StringIndexer(
                inputCol=label_col, outputCol="_label_index", stringOrderType="frequencyDesc", handleInvalid="keep"
            )
        )
        label = "_label_index"
    stages.append(
        VectorIndexer(
            inputCol=features_col, outputCol="_indexed", maxCategories=max_categories, handleInvalid="keep"
        )
    )
    stages.append(trees.estimator(params, label_col=label, features_col="_indexed"))
    cached_here = not train.is_cached
    data = train.persist(StorageLevel.MEMORY_AND_DISK) if cached_here else train
    try:
        return Pipeline(stages=stages).fit(data)
    finally:
        if cached_here:
            data.unpersist()


def train_and_evaluate(
    train: DataFrame,
    test: DataFrame,
    params: trees.TreeParams,
    max_categories: int = 10,
    label_col: str = "label",
    features_col: str = "features",
) -> tuple[PipelineModel | None, DataFrame]:
    """Fit on ``train``; ``split, metric, value`` rows for both tables."""
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    if train.isEmpty():
        counts = both.groupBy("split").agg(F.count(F.lit(1)).cast("double").alias("value"))
        return None, counts.select("split", F.lit("rows").alias("metric"), "value")
    model = fit_pipeline(train, params, max_categories, label_col, features_col)
    scored = model.transform(both)
    truth = "_label_index" if params.algo == "classification" else label_col
    return model, metrics.split_metrics(scored, params.algo, label=truth)
