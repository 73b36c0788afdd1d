"""Classification trees on LIBSVM lines whose slot numbers run into the millions.

A tree learner keeps statistics for every slot up to the largest, used or not.  So the
slots that training lines use are numbered anew without gaps, the tree is trained on
those numbers, and its rules are given in the lines' own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import leaves, trees
from sylva.operators.ranking import ranked
from sylva.operators.sinks import write_rejects, write_table
from sylva.plans import svm
from sylva.session import fresh_path

NODES = (
    "node_id int, parent_id int, slot long, threshold double, left_values array<double>, label double, "
    "n_train long, n_test long, n_correct long"
)


def used_slots(rows: DataFrame) -> DataFrame:
    """``slot, compact``: the zero-based slots that ``rows`` use, numbered from 0 in their order."""
    return ranked(rows.select(F.explode("indices").alias("slot")).distinct(), [], [F.col("slot")], "compact")


def numbered_rows(rows: DataFrame) -> DataFrame:
    """``row, label, indices, values``, written once so that lines are parsed once."""
    path = fresh_path(rows.sparkSession, "wide-rows")
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "label", "indices", "values")
    numbered.write.parquet(path)
    return rows.sparkSession.read.schema(numbered.schema).parquet(path)


def with_compact_slots(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """The lines of numbered ``rows`` with the numbers of ``slots``; values in other slots are left out.

    The dictionary is joined, so it may be larger than a task's memory.
    """
    pairs = rows.select("row", F.explode(F.arrays_zip("indices", "values")).alias("pair"))
    pairs = pairs.select("row", F.col("pair.indices").alias("slot"), F.col("pair.values").alias("value")).join(slots, "slot")
    own = pairs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("compact", "value"))).alias("pairs"))
    text = F.transform("pairs", lambda p: F.concat_ws(":", (p["compact"] + 1).cast("string"), p["value"].cast("string")))
    return rows.select("row", "label").join(own, "row", "left").select(
        F.concat_ws(" ", F.col("label").cast("string"), text).alias("_text")
    )


def rules(spark: SparkSession, tree, test: DataFrame, label_model, slot_model, slots: DataFrame) -> DataFrame:
    """One row per node of ``tree``, in the slots, values and labels of the lines, with the ``test`` rows that reach it."""
    nodes = {node.node_id: node for node in trees.saved_nodes(spark, tree).collect()}
    tested = [node.split.featureIndex for node in nodes.values() if node.leftChild >= 0]
    numbers = {row.compact: row.slot + 1 for row in slots.where(F.col("compact").isin(tested)).collect()}
    categories = trees.category_values_of(slot_model)
    found, above, waiting, leaf = [], [], [(0, None, [])], 0
    while waiting:
        at, parent, way = waiting.pop()
        node, way = nodes[at], [*way, (at, nodes[at].prediction)]
        slot = threshold = left = None
        if node.leftChild < 0:
            above += [(leaf, *step) for step in way]
            leaf += 1
        else:
            feature, (limit, *_) = node.split.featureIndex, node.split.leftCategoriesOrThreshold or [None]
            slot = numbers[feature]
            if node.split.numCategories < 0:
                threshold = limit
            else:
                # An index beyond the training values stands for values they lack.
                values = categories[feature]
                left = sorted(values[c] for c in node.split.leftCategoriesOrThreshold if c in values)
            waiting += [(node.rightChild, at, way), (node.leftChild, at, way)]
        label = float(label_model.labels[int(node.prediction)])
        found.append((at, parent, slot, threshold, left, label, int(node.rawCount)))
    reached = leaves.with_leaf(tree, tree, test).groupBy("leaf", "label_index").agg(F.count("*").alias("n"))
    counts = reached.join(F.broadcast(spark.createDataFrame(above, "leaf int, node_id int, prediction double")), "leaf").groupBy("node_id").agg(
        F.sum("n").alias("n_test"), F.sum(F.when(F.col("label_index") == F.col("prediction"), F.col("n")).otherwise(0)).alias("n_correct")
    )
    table = spark.createDataFrame(found, NODES.split(", n_test")[0])
    return table.join(counts, "node_id", "left").fillna(0, ["n_test", "n_correct"])


def train_and_explain(lines: DataFrame, test_lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Train a Gini tree on ``lines``, try it on ``test_lines`` and return its rules, one row per node.

    Accuracy on both files and the rejected lines go below ``out_dir``.  Without valid
    training lines there are no rules.
    """
    spark, out = lines.sparkSession, out_dir or fresh_path(lines.sparkSession, "wide-svm")
    data = svm.load(lines, test_lines)
    rejected = [bad.withColumn("file", F.lit(f)) for f, bad in (("train", data.train_rejected), ("test", data.test_rejected))]
    write_rejects(rejected[0].unionByName(rejected[1]), f"{out}/rejected", ["file", "status"])
    rows = numbered_rows(data.train)
    if rows.isEmpty():
        return spark.createDataFrame([], NODES)
    slots = used_slots(rows)
    train, test = (with_compact_slots(part, slots) for part in (rows, numbered_rows(data.test)))
    # Vectors need a slot, even if no line uses any.
    compact = svm.SvmData(train, test, data.train_rejected, data.test_rejected, max(slots.count(), 1))
    indexed, label_model, slot_model = svm.featurize(spark, compact)
    try:
        tree = svm.fit(indexed, trees.TreeParams(**svm.SVM_TREE))
        write_table(svm.evaluation_table(indexed, tree, label_model, data.width), f"{out}/metrics")
        found = rules(spark, tree, indexed.where("split = 'test'"), label_model, slot_model, slots)
        write_table(found, f"{out}/rules")
    finally:
        indexed.unpersist()
    return spark.read.schema(NODES).parquet(f"{out}/rules")
