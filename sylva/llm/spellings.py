"""Grouping spelling variants: words that one inserted, deleted or replaced letter tells apart.

Similar words are found through pivotal grams.  A word's bigrams are ordered from rare to
common; its first three are its prefix.  Two of these that don't overlap are its pivots,
chosen by dynamic programming so that they are as rare as possible.  One edit spoils at
most one pivot, so of two similar words the one whose prefix ends earlier has a pivot
among the other's prefix grams, at a place that the edit shifts by one letter at most.

The edit also lies on one side of the surviving pivot: the later pivot survives with all
that follows it, or the earlier one with all before it.  Of the rest, which holds the edit,
one half is untouched.  All of this goes into the key that pivots and prefix grams are
joined on, so words that merely share a gram never meet.  What meets is verified.

Words are runs of Latin letters; only A to Z are put in lower case.  Null texts have no
words, a null id is an empty one, repeated rows count each time, and an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import documents, staged

SHORTEST, LEAST_USES = 6, 5
#: A run of letters long enough for a word.
RUN = rf"[A-Za-z\x{{C0}}-\x{{FF}}]{{{SHORTEST},}}"
#: How many times as frequent a word's correct form must be.
TIMES = 5
GRAM, PREFIX_GRAMS = 2, 3
#: One word in so many loses a letter when errors are put in.
ERROR_EVERY = 199


def runs(docs: DataFrame) -> DataFrame:
    """Every run of at least ``SHORTEST`` letters, A to Z in lower case: ``doc_id, run``."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), 0)).alias("run"))
    return found.withColumn("run", F.translate("run", ascii_uppercase, ascii_lowercase))


def with_errors(run: Column, doc_id: Column, every: int = ERROR_EVERY) -> Column:
    """``run``, in one of ``every`` cases without one letter; document and run decide which."""
    seed = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    place = (seed % F.char_length(run)).cast("int")
    return F.when(seed % every == 0, F.concat(F.substring(run, F.lit(1), place), F.substring(run, place + 2, F.char_length(run)))).otherwise(run)


def usual_words(runs: DataFrame, least: int = LEAST_USES) -> DataFrame:
    """Words of a column ``word`` that occur ``least`` times or more, with that number ``n``."""
    return runs.where(F.char_length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two grams that don't overlap and have the least total rank, from ``(place, rank)`` by place."""
    best, chosen = None, (0, 0)
    ended: list[tuple[int, int]] = []  # the lowest rank among grams up to each one, with its place
    for place, rank in grams:
        before = [single for single, end in zip(ended, grams, strict=False) if end[0] + GRAM <= place]
        if before and (best is None or before[-1][0] + rank < best):
            best, chosen = before[-1][0] + rank, (before[-1][1], place)
        ended.append(min((rank, place), ended[-1]) if ended else (rank, place))
    return chosen


def head_keys(word: str, place: int, size: int) -> Iterator[str]:
    """Keys of a gram that survives with all before it, for a partner of ``size`` letters.

    The rest of the partner is halved: either half may be the one without the edit.
    """
    start = place + GRAM
    half = (size - start) // 2
    other = len(word) - (size - start - half)
    if start + half <= len(word):
        yield f"{size} {place} {word[: start + half]}"
    if other >= start:
        yield f"{size} {place} {word[:start]} {word[other:]}"


def tail_keys(word: str, place: int, size: int) -> Iterator[str]:
    """Keys of a gram that survives with all after it: those of the reversed word, told apart by a sign."""
    for key in head_keys(word[::-1], len(word) - GRAM - place, size):
        yield f"-{key}"


def word_keys(word: str, ranks: dict[str, int]) -> tuple[int, set[str], set[str]]:
    """The rank that the word's prefix ends with, the keys of its pivots, and those of its prefix grams."""
    own = [(i, ranks[word[i : i + GRAM]]) for i in range(len(word) - GRAM + 1)]
    first = sorted(sorted(own, key=lambda gram: gram[1])[:PREFIX_GRAMS])
    last = max(rank for _, rank in first)
    early, late = pivots(first)
    sizes = range(len(word) - 1, len(word) + 2)
    asked = {k for size in sizes for k in (*head_keys(word, early, size), *tail_keys(word, late, size))}
    # A gram that repeats the last one of the prefix belongs to it, too.
    places = [i for i, rank in own if rank <= last]
    return last, asked, {k for i in places for k in (*head_keys(word, i, len(word)), *tail_keys(word, i, len(word)))}


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of ``words`` (``word, n``) that one edit tells apart: ``word, near, near_n``."""
    gram = F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(GRAM)))))
    # The 90 Latin letters in lower case make 8,100 bigrams at most.
    counts = words.select(gram.alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    ranks = {row.gram: i for i, row in enumerate(counts)}

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"], strict=True):
                last, asked, given = word_keys(word, ranks)
                rows += [(key, True, last, word, n) for key in asked]
                rows += [(key, False, last, word, n) for key in given]
            yield pd.DataFrame(rows, columns=["key", "pivot", "last", "word", "n"])

    keys = staged(words.select("word", "n").mapInPandas(keyed, "key string, pivot boolean, last int, word string, n long"), "word-keys")
    one = keys.where("pivot").select("key", "last", "word", "n")
    two = keys.where("NOT pivot").select("key", F.col("last").alias("near_last"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    similar = (F.col("last") <= F.col("near_last")) & (F.levenshtein("word", "near", 1) == 1)
    pairs = one.join(two, "key").where(similar).select("word", "n", "near", "near_n")
    return pairs.union(pairs.select("near", "near_n", "word", "n")).distinct().select("word", "near", "near_n")


def with_roots(forms: DataFrame) -> DataFrame:
    """Follow ``word, form`` to the last form: ``word, root``.

    A form is several times as frequent as its word, so chains are short and never close.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        nexts = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "word-roots")
        roots = nexts.drop("further")
        if nexts.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Each of ``words`` (``word, n``; four letters or more) with its correct form, if a near word is ``times`` as frequent.

    The form is the most frequent near word, between equals the first in code-point order; ``root`` is where
    forms of forms end, or the word itself.
    """
    words = staged(words, "usual-words")
    most = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("most")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), most)
    correct = -F.col("most.n") >= times * F.col("n")
    found = staged(
        words.join(near, "word", "left").select(
            "word", F.when(correct, F.col("most.word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(correct, -F.col("most.n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = with_roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants among the corpus's words, a known share of which lose a letter first."""
    words = runs(documents(spark, data_dir)).select(with_errors(F.col("run"), F.col("doc_id")).alias("word"))
    return spelling_variants(usual_words(words))
