"""Balanced label propagation: linked documents share a shard, and shards stay even.

Documents are linked when they share a key; the pairs behind a key are never listed.
In each round a key votes for the shard that holds most of its documents, every
document follows its strongest key, and a shard admits whole keys until its quota is
full.  Keys that it turns away ask for shards with room in the next round.  What finds
no room in the end, and all documents without links, then fill the vacancies in order,
so shard counts differ by one at most and a key is cut only where a vacancy ends.

A key with more documents than a shard holds first fills whole shards of its own; the
rest of it is placed like any other key.  Its rows are numbered by many tasks.  Null keys
link nothing.  An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.common import documents, staged, with_running_sum

SHARDS = 40
ROUNDS = 4
ROW_OVERHEAD = 16


def numbered(rows: DataFrame, group: str) -> DataFrame:
    """Number rows of ``group``, from 0, so that rows of one key follow each other.

    ``upto`` is the number after the last row of the key.
    Keys get their first number from the sizes of those before them; inside a key,
    rows follow their ``draw``.
    """
    keys = rows.groupBy(group, "place").agg(F.count("*").alias("here"))
    first = with_running_sum(keys, F.col("here"), [group], ["place"], "first")
    inner = with_running_sum(rows, F.lit(1), [group, "place"], ["draw", "row"], "inner", buckets=64)
    return inner.join(first, [group, "place"]).withColumns(
        {"number": F.col("first") + F.col("inner"), "upto": F.col("first") + F.col("here")}
    ).drop("first", "inner", "here")


def whole_shards(rows: DataFrame, links: DataFrame, shards: int, quota: int) -> tuple[DataFrame | None, int]:
    """Rows of keys above the quota that fill whole shards, the last ones: ``row, draw, shard``, and how many these are."""
    large = links.groupBy("key").agg(F.count("*").alias("members")).where(F.col("members") > quota)
    # Few keys are that large, as a row has few keys.
    own = links.join(F.broadcast(large), "key").groupBy("row").agg(F.max(F.struct("members", "key")).alias("top"))
    own = staged(own.join(rows, "row").select("row", "draw", F.col("top.key").alias("key")), "shard-large")
    first, taken = [], 0
    for r in own.groupBy("key").count().orderBy("key").collect():
        if r["count"] >= quota > 0:
            first.append((r["key"], shards - taken - r["count"] // quota, r["count"] // quota))
            taken += r["count"] // quota
    if not first:
        return None, 0
    schema = T.StructType([own.schema["key"], T.StructField("start", T.IntegerType()), T.StructField("wholes", T.IntegerType())])
    starts = F.broadcast(rows.sparkSession.createDataFrame(first, schema))
    turn = with_running_sum(own, F.lit(1), ["key"], ["draw", "row"], "number", buckets=64).join(starts, "key")
    part = F.floor(F.col("number") / quota).cast("int")
    return staged(turn.where(part < F.col("wholes")).select("row", "draw", (F.col("start") + part).alias("shard")), "shard-whole"), taken


def propagated(rows: DataFrame, links: DataFrame, shards: int, quota: int, rounds: int) -> DataFrame:
    """Labels of linked rows after some rounds: ``row, draw, place, label``.

    ``place`` orders the rows of a shard by the key that each follows.
    """
    sizes = links.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").drop("members")
    links = staged(links.join(sizes, "key"), "shard-links")
    labels = staged(
        links.select("row").distinct().join(rows, "row")
        .select("row", "draw", F.col("draw").alias("place"), F.pmod("draw", F.lit(shards)).cast("int").alias("label")),
        "shard-labels",
    )
    for turn in range(rounds):
        votes = links.join(labels.select("row", "label"), "row").groupBy("key", "label").agg(F.count("*").alias("votes"))
        choice = votes.groupBy("key").agg(
            F.max(F.struct("votes", F.xxhash64("key", "label").alias("tie"), F.col("label").alias("wish"))).alias("best")
        )
        wishes = (
            links.join(choice, "key").groupBy("row")
            .agg(F.max(F.struct("best", F.xxhash64("key").alias("place"))).alias("top"))
            .select("row", "top.best.wish", F.col("top.place").alias("place"))
        )
        asked = staged(numbered(labels.drop("place").join(wishes, "row"), "wish"), "shard-asked")
        fits = F.col("upto") <= quota
        # One count for each shard comes to the driver.
        counts = asked.groupBy("wish").agg(
            F.count_if(fits).alias("held"), F.count_if(~fits).alias("away"), F.count_if(F.col("wish") != F.col("label")).alias("moved")
        ).collect()
        held = {r["wish"]: r["held"] for r in counts}
        ends = list(accumulate(quota - held.get(s, 0) for s in range(shards)))
        # A key turned away asks for a shard by chance, in proportion to the room there.
        spot = F.pmod(F.xxhash64("place", F.lit(turn)), F.lit(max(ends[-1], 1)))
        other = F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e <= spot))
        label = F.when(fits, F.col("wish")).otherwise(F.least(other, F.lit(shards - 1)))
        labels = asked.select("row", "draw", "place", label.alias("label"))
        if not any(r["away"] or r["moved"] for r in counts):
            break
    return labels


def balanced_shards(rows: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Put every row in one of ``shards`` shards: ``row, shard, slot``.

    ``rows`` has a unique ``row`` number and ``links`` has ``row, key``.  Slots number
    the rows of a shard from 0.
    """
    rows = staged(rows.select("row", F.xxhash64("row").alias("draw")), "shard-rows")
    links = links.where("key IS NOT NULL").select("row", "key")
    n = rows.count()
    whole, taken = whole_shards(rows, links, shards, n // shards)
    free = rows
    if whole is not None:
        free, links = (part.join(whole.select("row"), "row", "left_anti") for part in (rows, links))
    # Whole shards are the last ones, and lack one row at most.
    quotas = [n // shards + (s < n % shards) for s in range(shards)]
    room = [q if s < shards - taken else q - n // shards for s, q in enumerate(quotas)]
    quota = F.get(F.array(*[F.lit(q) for q in room]), F.col("label"))
    labels = numbered(propagated(free, links, max(shards - taken, 1), n // shards, rounds), "label")
    labels = staged(labels.select("row", "draw", "place", "label", (F.col("upto") <= quota).alias("settled")), "shard-settled")
    # One count for each shard comes to the driver.
    held = {r["label"]: r["count"] for r in labels.where("settled").groupBy("label").count().collect()}
    ends = list(accumulate(room[s] - held.get(s, 0) for s in range(shards)))
    others = free.join(labels, "row", "left_anti").select("row", "draw", F.lit(1).alias("part"), F.col("draw").alias("place"))
    waiting = labels.where("NOT settled").select("row", "draw", F.lit(0).alias("part"), "place").unionByName(others)
    queued = numbered(waiting, "part")
    ahead = F.when(F.col("part") == 1, F.lit(ends[-1]) - F.lit(1) - F.col("number")).otherwise(F.col("number"))
    full = F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e <= ahead))
    placed = labels.where("settled").select("row", "draw", F.col("label").alias("shard")).unionByName(
        queued.select("row", "draw", full.alias("shard"))
    )
    if whole is not None:
        placed = placed.unionByName(whole)
    return with_running_sum(staged(placed, "shard-placed"), F.lit(1), ["shard"], ["draw", "row"], "slot").select(
        "row", "shard", F.col("slot").cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the whole corpus evenly by rows, keeping equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = staged(
        documents(spark, data_dir).select(
            F.monotonically_increasing_id().alias("row"), "doc_id",
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("key"),
        ),
        "shard-documents",
    )
    return docs.join(balanced_shards(docs, docs.select("row", "key")), "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
