"""Removing passages that occurred before, by suffix arrays.

A byte goes when it lies in a string of ``length`` bytes that also starts earlier: in a
document with a smaller id, or before in the same one.  The first occurrence stays.

No machine could sort the suffixes of a whole corpus, so it is cut into shards that can
be searched alone.  Every window of ``length`` bytes belongs to the least hash among its
32-byte strings; equal windows belong to the same, and neighbouring windows mostly share
one and travel as one piece of text.  Pieces are first compared by hashes alone: those
whose string occurs once can't hold a repeat, and of equal pieces only the first needs a
search, so a passage in a third of all documents is a single piece.  Only what is left is
cut from the texts and joined to texts of a few megabytes, whose suffix arrays show which
windows are equal.  A string in so many surroundings that
its pieces exceed a shard is searched by Spark instead, by hashes of its whole windows.

A null text is empty; texts shorter than ``length`` lose nothing.  A null id comes before
all others.  Rows that repeat an id and a text are one document and get equal results.  An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.llm.common import documents, staged, text_blocks
from sylva.llm.near import STEP, mixed
from sylva.llm.suffixes import repeats_previous, suffix_array

LENGTH = 100
GRAM = 32
#: Bytes of text that one suffix array covers; the last hash may add as many again.
SHARD_BYTES = 3_000_000
#: Bytes of text whose windows are hashed at a time.
WINDOW_BYTES = 500_000
#: Odd factors of the rolling hash, one for each doubling of the hashed length.
FACTORS = mixed(np.arange(1, 6, dtype=np.uint64)) | np.uint64(1)
BYTE_VALUES = mixed(np.arange(7, 263, dtype=np.uint64))

#: An odd number and its inverse, so that a piece's hash does not depend on where it starts.
BASE = int(STEP)
INVERSE = pow(BASE, -1, 2**64)

PIECE_ENDS = "id long, text_hash long, place long, key long, same long, twice boolean"
#: Start and size of a piece travel as one number.
SIZE_BITS = 31


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32-byte string at each place."""
    hashes, reach = BYTE_VALUES[data], 1
    for factor in FACTORS:
        hashes = hashes[:-reach] * factor + hashes[reach:]
        reach *= 2
    return mixed(hashes)


def least_grams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Where the string of least hash starts in each window of ``length`` bytes."""
    # Half of the hash decides, then the place, so equal windows choose alike.
    half = np.uint64(32)
    least, reach, wanted = (hashes >> half << half) | np.arange(len(hashes), dtype=np.uint64), 1, length - GRAM + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return (least & np.uint64(2**32 - 1)).astype(np.int64)


def piece_hashes(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each piece, from the hashes of all 32-byte strings in their order."""
    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64))

    sums = np.append(np.uint64(0), np.cumsum(hashes * powers(BASE)))
    own = sums[starts + sizes - GRAM + 1] - sums[starts]
    return mixed(own * powers(INVERSE)[starts] + sizes.astype(np.uint64))


def piece_ends(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Where the pieces of each text start, how long they are, and their hashes."""
    for texts, (ids, text_hashes) in text_blocks(batches, "id", "text_hash"):
        data = [text.encode() for text in texts]
        sizes = np.array([len(d) for d in data], np.int64)
        if sizes.sum() < length:
            continue
        hashes = gram_hashes(np.frombuffer(b"".join(data), np.uint8))
        place = least_grams(hashes, length)
        least = hashes[place]
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(data)), sizes)[: len(least)]
        inside = np.arange(len(least)) + length <= ends[owner]
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
        runs = np.flatnonzero(new & inside)
        # A run ends before the next one, or with the last window of its text.
        nexts = np.append(np.flatnonzero(new), len(least))
        # The same string at a second place in a run can mean a repeat within the piece.
        moves = np.append(0, np.cumsum(np.diff(place) != 0))
        stop = np.minimum(nexts[np.searchsorted(nexts, runs, "right")], ends[owner[runs]] - length + 1)
        long = stop - runs + length - 1
        yield pd.DataFrame({
            "id": np.array(ids, np.int64)[owner[runs]],
            "text_hash": np.array(text_hashes, np.int64)[owner[runs]],
            "place": ((runs - (ends - sizes)[owner[runs]]) << SIZE_BITS) | long,
            "key": least[runs].astype(np.int64),
            "same": piece_hashes(hashes, runs, long).astype(np.int64),
            "twice": moves[stop - 1] > moves[runs],
        })


def repeated_windows(pieces: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Spans of ``pieces``, in order, covered by windows that start earlier too: piece, start, end."""
    text = np.frombuffer(b"".join(piece + b"\xff" for piece in pieces) + b"\xfe", np.uint8) + np.uint8(2)
    order = suffix_array(text)  # 0xff becomes 1 between pieces, 0xfe becomes 0 at the end
    sizes = np.array([len(piece) + 1 for piece in pieces])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    valid = np.append(np.arange(len(owner)) + length < ends[owner], False)
    group = np.cumsum(~repeats_previous(text, order, length)[order]) - 1
    first = np.full(group[-1] + 1, len(text))
    np.minimum.at(first, group, order)
    later = np.sort(order[(first[group] < order) & valid[order]])
    if not len(later):
        return []
    # Windows of one piece that overlap or touch make one span.
    apart = (np.diff(later) > length) | (owner[later[1:]] != owner[later[:-1]])
    begin, end = later[np.append(True, apart)], later[np.append(apart, True)] + length
    base = (ends - sizes)[owner[begin]]
    return list(zip(owner[begin].tolist(), (begin - base).tolist(), (end - base).tolist(), strict=True))


SPANS = "id long, text_hash long, start int, end int"


def search_shards(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Spans of repeated windows among pieces that arrive sorted by key."""

    def searched(rows: list[tuple]) -> pd.DataFrame:
        rows.sort(key=lambda row: row[1:4])
        spans = repeated_windows([row[4] for row in rows], length)
        found = [(*rows[i][1:3], rows[i][3] + start, rows[i][3] + end) for i, start, end in spans]
        return pd.DataFrame(found, columns=["id", "text_hash", "start", "end"])

    rows, places, size, key = [], set(), 0, None
    for batch in batches:
        for row in batch[["key", "id", "text_hash", "start", "piece"]].itertuples(index=False, name=None):
            if size >= SHARD_BYTES and row[0] != key:
                yield searched(rows)
                rows, places, size = [], set(), 0
            key = row[0]
            # Rows that repeat an id and a text bring their pieces again.
            if row[1:4] not in places:
                places.add(row[1:4])
                rows.append(row)
                size += len(row[4])
    if rows:
        yield searched(rows)


def window_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of each window of ``length`` bytes."""
    hashes, reach = mixed(data + np.uint64(seed)), 1
    while reach < length:
        step = min(reach, length - reach)
        hashes = mixed(hashes[:-step] * STEP + hashes[step:])
        reach += step
    return hashes


WINDOWS = "id long, text_hash long, start int, one long, two long"


def hashed_windows(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Every window of the pieces with a hash of 128 bits."""
    for batch in batches:
        for _, rows in batch.groupby(batch["piece"].map(len).cumsum() // WINDOW_BYTES):
            sizes = rows["piece"].map(len).to_numpy()
            data = np.frombuffer(b"".join(rows["piece"]), np.uint8).astype(np.uint64)
            ends, owner = np.cumsum(sizes), np.repeat(np.arange(len(sizes)), sizes)
            at = np.flatnonzero(np.arange(len(data)) + length <= ends[owner])
            own = owner[at]
            one, two = (window_hashes(data, length, seed)[at].astype(np.int64) for seed in (1, 1000))
            yield pd.DataFrame({
                "id": rows["id"].to_numpy()[own], "text_hash": rows["text_hash"].to_numpy()[own],
                "start": rows["start"].to_numpy()[own] + at - (ends - sizes)[own], "one": one, "two": two,
            })


def crowded_spans(pieces: DataFrame, length: int) -> DataFrame:
    """Spans of repeated windows among ``id, text_hash, start, piece``, however many share a key."""
    windows = pieces.mapInPandas(lambda batches: hashed_windows(batches, length), WINDOWS)
    place = F.struct("id", "text_hash", "start")
    first = windows.groupBy("one", "two").agg(F.min(place).alias("first"), F.count("*").alias("uses")).where("uses > 1")
    return windows.join(first, ["one", "two"]).where(place != F.col("first")).select(
        "id", "text_hash", "start", (F.col("start") + length).alias("end")
    )


def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Remove each text's spans."""
    for batch in batches:
        rows = []
        for doc_id, text, starts, ends in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["starts"], batch["ends"], strict=True):
            data, kept, at, removed, spans = (text or "").encode(), [], 0, 0, 0
            for start, end in sorted(zip(starts, ends, strict=True)) if starts is not None else ():
                if start > at or not spans:
                    kept.append(data[at:start])
                    spans += 1
                    at = start
                removed += max(0, end - at)
                at = max(at, end)
            kept.append(data[at:])
            left = b"".join(kept)
            rows.append((doc_id, len(data), removed, spans, hashlib.sha256(left).hexdigest(), left))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).astype({"doc_id": "Int64"})


CUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``id``, without nulls, and ``text_hash``, which together name a document."""
    least = F.lit(-(2**63)).cast("long")
    return docs.select("doc_id", F.coalesce("doc_id", least).alias("id"), F.xxhash64("doc_id", "text").alias("text_hash"), "text")


def crowded_keys(pieces: DataFrame, shard_bytes: int) -> DataFrame:
    """Keys whose pieces, ``size`` bytes each, are too long for one suffix array."""
    return pieces.groupBy("key").agg(F.sum("size").alias("total")).where(F.col("total") > shard_bytes).select("key")


def shared_pieces(docs: DataFrame, length: int) -> DataFrame:
    """Pieces that equal an earlier one (``copy``), and first ones that may hold other repeats.

    Returns ``key, id, text_hash, start, size, copy``.
    """
    ends = docs.select("id", "text_hash", "text").mapInPandas(lambda batches: piece_ends(batches, length), PIECE_ENDS)
    place = F.struct("id", "text_hash", "place")
    equal = Window.partitionBy("key", "same").orderBy("id", "text_hash", "place")
    alike = Window.partitionBy("key")
    # One exchange and one sort serve both windows.
    return (
        ends.repartition("key")
        .withColumn("copy", place != F.first(place).over(equal)).withColumn("nth", F.row_number().over(equal))
        .withColumn("several", F.min("same").over(alike) != F.max("same").over(alike))
        .where("copy OR nth = 1 AND (several OR twice)")
        .select(
            "key", "id", "text_hash", F.shiftright("place", SIZE_BITS).cast("int").alias("start"),
            F.col("place").bitwiseAND(2**SIZE_BITS - 1).cast("int").alias("size"), "copy",
        )
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """All spans to remove from keyed documents: ``id, text_hash, start, end``, in bytes."""
    shared = staged(shared_pieces(docs, length), "repeat-pieces")
    copies = shared.where("copy").select("id", "text_hash", "start", (F.col("start") + F.col("size")).alias("end"))
    firsts = shared.where("NOT copy").drop("copy")
    crowded = staged(crowded_keys(firsts, shard_bytes), "repeat-crowded")

    def cut_out(places: DataFrame) -> DataFrame:
        # All columns of the documents are kept, so the texts' exchange also serves the removal.
        piece = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size"))
        return docs.join(places, ["id", "text_hash"]).select("key", "doc_id", "id", "text_hash", "start", piece.alias("piece"))

    if not crowded.isEmpty():
        copies = copies.unionByName(crowded_spans(cut_out(firsts.join(crowded, "key", "left_semi")), length))
        firsts = firsts.join(crowded, "key", "left_anti")
    others = (
        cut_out(firsts).repartition("key").sortWithinPartitions("key")
        .mapInPandas(lambda batches: search_shards(batches, length), SPANS)
    )
    return copies.unionByName(others)


def without_repeats(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per document with what is left of it, as bytes, and what was removed."""
    docs = keyed(docs)
    spans = repeated_spans(docs, length, shard_bytes).groupBy("id", "text_hash").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    return docs.join(spans, ["id", "text_hash"], "left").select("doc_id", "text", "starts", "ends").mapInPandas(cut, CUT)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 100 bytes or more from the whole corpus."""
    return without_repeats(documents(spark, data_dir)).drop("kept")
