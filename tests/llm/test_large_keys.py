"""Keys that need several shards, and keys that compete for room."""

from pyspark.sql import functions as F

from sylva.llm import sharding


def test_a_large_key_takes_as_few_shards_as_it_needs(spark):
    key = F.expr("CASE WHEN id < 700 THEN 'hot' WHEN id < 1700 THEN string(id % 40) END")
    table = spark.range(2000).select(F.col("id").alias("row"), key.alias("key"))
    found = sharding.balanced_shards(table, table, shards=20).join(table, "row")
    shards = {r.key: r.n for r in found.groupBy("key").agg(F.countDistinct("shard").alias("n")).collect()}
    assert {r["count"] for r in found.groupBy("shard").count().collect()} == {100}
    assert shards["hot"] == 7
    # Thirteen shards are left, so few of the forty keys of 25 rows can lie across an end.
    assert sum(n > 1 for key, n in shards.items() if key not in (None, "hot")) <= 3
