"""What jobs write beside the rows they return, and tables that depart from what is declared."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sylva.plans import claims, dense, points, risk, svm
from sylva.sources.tables import CLAIM_CATEGORICAL, CLAIM_CONTINUOUS, read_table
from sylva.streaming import claims as claims_stream
from sylva.streaming.common import StreamPaths


@pytest.mark.parametrize(
    "job",
    [
        svm.training_rows, svm.test_rows, dense.parsed_points, dense.evaluate_table, points.binary_parsed,
        points.label_last_parsed, points.keyed_parsed, risk.preview_predictions,
    ],
)
def test_rejected_rows_are_written_and_counted(spark, sf001, scratch, job):
    job(spark, sf001, scratch + "/rejects")
    rows = spark.read.parquet(scratch + "/rejects")
    counts = spark.read.parquet(scratch + "/rejects_counts")
    assert rows.count() == counts.agg(F.sum("n_rows")).first()[0] > 0


def test_evaluation_writes_rejects_and_tree_size(spark, sf001, scratch):
    svm.evaluate(spark, sf001, out_dir=scratch + "/out")
    size, summary = spark.read.parquet(scratch + "/out/tree").first(), svm.tree_summary(spark, sf001).first()
    assert (size.depth, size.n_nodes) == (summary.depth, summary.n_nodes)
    assert spark.read.parquet(scratch + "/out/rejected_counts").count() > 0


def test_checkpoints_go_to_the_given_folder(spark, sf001, scratch):
    plain = svm.evaluate(spark, sf001).collect()
    cached = svm.evaluate_with_checkpoints(spark, sf001, 1, scratch + "/nodes").collect()
    assert sorted(cached) == sorted(plain) and os.listdir(scratch + "/nodes")
    assert scratch not in spark.sparkContext.getCheckpointDir()


def test_saved_scores_report_the_held_out_error(spark, sf001, scratch):
    points.saved_model_scores(spark, sf001, scratch + "/scores", scratch + "/error")
    assert spark.read.parquet(scratch + "/error").first().n_test > 0


def test_renamed_or_retyped_columns_are_named(spark, sf001, scratch):
    whole = read_table(spark, sf001, "claim_train")
    whole.withColumnRenamed("cat5", "kind5").withColumn("cont2", F.lit("x")).write.parquet(scratch + "/claim_train.parquet")
    with pytest.raises(ValueError, match="cat5 is missing.*cont2 is string, not double"):
        read_table(spark, scratch, "claim_train")
    assert "idx_cat5" not in {r.feature for r in claims.claim_features(spark, scratch).collect()}


def claim_rows(spark, n, levels, with_loss=True):
    """Made-up claims: ``cat1`` has ``levels`` levels, which decide the loss."""
    level = F.col("id") % levels
    cells = [F.concat(F.lit("L"), level).alias(c) if c == "cat1" else F.lit("A").alias(c) for c in CLAIM_CATEGORICAL]
    cells += [(F.col("id") / 7).alias(c) for c in CLAIM_CONTINUOUS]
    loss = [((level * 37) % 5 * 100.0).cast("double").alias("loss")] if with_loss else []
    return spark.range(n).select("id", *cells, *loss)


@pytest.mark.parametrize(("n", "levels"), [(12, 12), (600, 51)])
def test_categories_stay_categories_at_every_level_count(spark, n, levels):
    prep = claims.prepare(spark, claim_rows(spark, n, levels), claim_rows(spark, n, levels, False))
    fit = claims.fit_regressor(spark, prep)
    rules = claims.tree_rules(spark, fit, prep).where("NOT is_leaf").collect()
    assert rules[0].condition.startswith("idx_cat1 in (")
    assert claims.score_new(prep, fit).count() == n


def test_only_rows_that_the_loss_tree_reads_repeatedly_are_written_for_it(spark):
    prep = claims.prepare(spark, claim_rows(spark, 40, 4), claim_rows(spark, 30, 4, False))
    fit = claims.fit_regressor(spark, prep)
    assert {r.split for r in fit.rows.collect()} == {"train", "validation"}
    assert fit.rows.count() == 40
    # Made-up losses depend on the level alone, so new claims get those of equal training claims.
    assert {(r.id, round(r.predicted_loss)) for r in claims.score_new(prep, fit).collect()} == {(i, i % 4 * 37 % 5 * 100) for i in range(30)}


def test_claims_stream_sets_unknown_levels_aside(spark, scratch):
    known = claim_rows(spark, 20, 4)
    prep = claims.prepare(spark, known, claim_rows(spark, 20, 4, False))
    claim_rows(spark, 20, 5, False).coalesce(1).write.parquet(scratch + "/new")
    paths = StreamPaths(scratch + "/stream")
    assert claims_stream.run(spark, scratch + "/new", prep.indexer, prep.features, paths).count() == 16
    aside = spark.read.parquet(paths.quarantine).collect()
    assert [r.unknown_levels for r in aside] == [["cat1"]] * 4
    assert isinstance(prep.indexer, PipelineModel)


def test_written_rows_save_counting_from_whole_tables(spark, scratch):
    tables = []
    for name, with_loss in (("train", True), ("test", False)):
        gaps = F.when(F.col("id") % 3 > 0, F.col("cont1")).alias("cont1")
        rows = claim_rows(spark, 30, 4, with_loss)
        rows.select(*[gaps if c == "cont1" else c for c in rows.columns]).write.parquet(f"{scratch}/{name}")
        tables.append(spark.read.parquet(f"{scratch}/{name}"))
    prep = claims.prepare(spark, *tables)
    counts = claims.split_counts(*tables, prep.rows)
    assert sorted(counts.collect()) == sorted(claims.split_counts(*tables).collect())
    assert "cont1" not in counts._jdf.queryExecution().executedPlan().toString()
