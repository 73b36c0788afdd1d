"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut the bytes of a text into tokens.  Where a token of each ends at the
same byte, the text has a shared cut.  Groups are found by divide and conquer: a shared
cut near the middle of a stretch is located by bisection, then both halves are treated
alike; a stretch without one is a group.  All stretches of one depth are worked on
together, so the recursion is a loop over depths.

Neither tokenizer joins characters across a space that follows a character other than
white space.  So texts are cut there into words, and a worker aligns every word it meets
once.  Two tokens are linked where their bytes overlap.

How often a pair of ids is linked in the whole corpus comes from pair counts of blocks of
texts: Spark sums them, and each block gets back the counts of its own pairs.

Texts that are null or empty have no tokens, nor have those whose tokens don't spell the
text (one of the tokenizers writes U+2581 for a space).  Null ids are kept, repeated rows
count each time, and an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.llm.common import documents, staged, text_blocks

#: A space where no token of either kind crosses.  One that ends the text stays with the word before it.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?!\Z)")
#: Words that a Python worker remembers at a time, some 600 MB.
REMEMBERED = 1_000_000
#: A pair of ids as one number: the first times this, plus the second.
FIRST = 1 << 32


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Positions in ``ends_a`` whose ends also occur in ``ends_b``, ascending.

    Both are ascending and close with the same end.  A stretch of ``ends_a`` looks for a shared end from
    its middle outwards; the first one found splits it in two.
    """
    low, high = np.array([0]), np.array([len(ends_a) - 1])  # ends inside a stretch: low <= i < high
    found = [high[len(ends_a) == 0 :]]
    while True:
        wide = low < high
        low, high = low[wide], high[wide]
        if not len(low):
            return np.sort(np.concatenate(found))
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        searching, step = np.arange(len(low)), 0
        while len(searching):
            # 0, 1, -1, 2, -2, ... from the middle
            at = middle[searching] + ((step + 1) // 2 if step % 2 else -(step // 2))
            inside = (at >= low[searching]) & (at < high[searching])
            end = ends_a[np.where(inside, at, 0)]
            hit = inside & (ends_b[np.minimum(np.searchsorted(ends_b, end), len(ends_b) - 1)] == end)
            cut[searching[hit]] = at[hit]
            reach = (step + 1) // 2
            more = (middle[searching] + reach < high[searching]) | (middle[searching] - reach >= low[searching])
            searching, step = searching[~hit & more], step + 1
        split = cut >= 0
        found.append(cut[split])
        low, high = np.concatenate([low[split], cut[split] + 1]), np.concatenate([cut[split], high[split]])


class Tokens:
    """The ids that a tokenizer gives to text, and the bytes that each id stands for."""

    def __init__(self, encode, pieces: list[bytes]) -> None:
        self.encode, self.pieces = encode, pieces
        self.sizes = np.array([len(p) for p in pieces], np.int64)

    def spelled(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def byte_tokens(path: str) -> Tokens:
    """A byte-level tokenizer; text gets a space in front.  Names of special tokens are plain text."""
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    tokenizer.encode_special_tokens = True
    # Bytes that can't be printed are written as the characters from 256 on.
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printed}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printed)))}
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    pieces = [bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode() for name in names]
    return Tokens(lambda text: tokenizer.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, pieces)


def piece_tokens(path: str) -> Tokens:
    """A tokenizer of pieces that puts a space in front itself and falls back to single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Tokens(model.encode, pieces)


class AlignedWords:
    """The groups and linked pairs of every word seen so far; words go by the number they got."""

    #: What follows an id: within a kind, before the group's second kind, after a group, after a word.
    SIGNS = ",|;\n"

    def __init__(self, a: Tokens, b: Tokens) -> None:
        self.a, self.b = a, b
        self.signed = [f"{i}{sign}" for i in range(max(len(a.pieces), len(b.pieces))) for sign in self.SIGNS]
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.groups: list[str] = []
        #: Tokens of each kind and groups of each word; without any, the word can't be aligned.
        self.counts = array("i")
        self.pairs, self.starts = array("q"), array("q", [0])

    def learn(self, words: set[str]) -> None:
        if len(self.codes) > REMEMBERED:
            self.forget()
        new = [word for word in words if word not in self.codes]
        # Words in front of others end with a character other than white space, so they can share a call.
        plain = [word for word in new if word and not word[-1].isspace() and "▁" not in word]
        if plain and not self.add(plain):
            for word in plain:
                self.add([word]) or self.add_unaligned(word)
        for word in set(new).difference(plain):
            self.add([word]) or self.add_unaligned(word)

    def add_unaligned(self, word: str) -> None:
        self.codes[word] = len(self.codes)
        self.groups.append("")
        self.counts.extend((0, 0, 0))
        self.starts.append(len(self.pairs))

    def add(self, words: list[str]) -> bool:
        """Align ``words``, unless the tokens don't spell them."""
        text = " ".join(words)
        ids_a, ids_b = self.a.encode(text), self.b.encode(text)
        if not self.a.spelled(ids_a) == self.b.spelled(ids_b) == b" " + text.encode():
            return False
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        cuts = ends_a[shared_cuts(ends_a, ends_b)]
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        # Inside a group every end of either kind closes one overlap.
        ends = np.sort(np.concatenate([cuts, ends_a[~np.isin(ends_a, cuts)], ends_b[~np.isin(ends_b, cuts)]]))
        linked = a[np.searchsorted(ends_a, ends)] * FIRST + b[np.searchsorted(ends_b, ends)]
        upto = [np.searchsorted(own, word_ends, "right") for own in (ends_a, ends_b, cuts, ends)]
        self.codes.update(zip(words, range(len(self.codes), len(self.codes) + len(words)), strict=True))
        self.counts.frombytes(np.stack([np.diff(u, prepend=0) for u in upto[:3]], 1).astype(np.int32).tobytes())
        self.starts.frombytes((len(self.pairs) + upto[3]).astype(np.int64).tobytes())
        self.pairs.frombytes(linked.tobytes())
        self.groups += self.written(a, b, np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts), upto[2])
        return True

    def written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, groups: np.ndarray) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2``, from where groups end in both kinds and words among groups."""
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        # Ids in their order in the text to write; each with the sign that follows it.
        written = np.empty(len(a) + len(b), np.int64)
        sign = np.zeros(len(a), np.int64)
        sign[last_a] = 1
        written[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = a * len(self.SIGNS) + sign
        sign = np.zeros(len(b), np.int64)
        sign[last_b] = 2
        sign[last_b[groups - 1]] = 3
        written[np.arange(len(b)) + (last_a + 1)[group_b]] = b * len(self.SIGNS) + sign
        return "".join(map(self.signed.__getitem__, written.tolist())).split("\n")[:-1]


@functools.lru_cache(maxsize=1)
def aligned_words(path_a: str, path_b: str, job: str) -> AlignedWords:
    """The aligner of this Python worker.  Each ``job`` starts anew, so its time doesn't depend on earlier ones."""
    return AlignedWords(byte_tokens(path_a), piece_tokens(path_b))


COUNTS = ["n_a", "n_b", "n_groups"]
ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, groups string, words binary,"
    " pairs array<long>, uses array<long>, links binary, word_links binary"
)


def align_blocks(batches: Iterator[pd.DataFrame], path_a: str, path_b: str, job: str, digest: bool) -> Iterator[pd.DataFrame]:
    """One row for each text.  The first of a block also holds the block's pairs of ids.

    ``words`` numbers the text's words within the block; ``links`` has the places in ``pairs`` that words link,
    and ``word_links`` how many are each word's.
    """
    known = aligned_words(path_a, path_b, job)
    block = TaskContext.get().partitionId() << 33
    for texts, (ids,) in text_blocks(batches, "doc_id"):
        split = [BETWEEN_WORDS.split(text) if text else [] for text in texts]
        known.learn(set().union(*split))
        codes = [list(map(known.codes.__getitem__, words)) for words in split]
        counts = np.array(known.counts, np.int64).reshape(-1, 3)
        sums = np.zeros((len(texts), 3), np.int64)
        for i, own in enumerate(codes):
            each = counts[own]
            if len(own) and each[:, 0].all():
                sums[i] = each.sum(0)
            else:
                codes[i] = []
        used, words = np.unique(np.array([c for own in codes for c in own], np.int64), return_inverse=True)
        starts = np.array(known.starts, np.int64)
        sizes = (starts[1:] - starts[:-1])[used]
        linked = np.array(known.pairs, np.int64)[np.arange(sizes.sum()) + np.repeat(starts[used] - (np.cumsum(sizes) - sizes), sizes)]
        pairs, links = np.unique(linked, return_inverse=True)
        uses = np.bincount(links, np.repeat(np.bincount(words, minlength=len(used)), sizes), len(pairs)).astype(np.int64)
        groups = [";".join(map(known.groups.__getitem__, own)) for own in codes]
        rest = [None] * (len(texts) - 1)
        yield pd.DataFrame({
            "block": block, "doc_id": pd.array(ids, "Int64"), **dict(zip(COUNTS, sums.T, strict=True)),
            "groups": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups] if digest else groups,
            "words": [own.astype(np.int32).tobytes() for own in np.split(words, np.cumsum([len(c) for c in codes])[:-1])],
            "pairs": [pairs, *rest], "uses": [uses, *rest],
            "links": [links.astype(np.int32).tobytes(), *rest], "word_links": [sizes.astype(np.int32).tobytes(), *rest],
        })
        block += 1


WEIGHED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def weigh_links(texts: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """The texts of a block with sums over their links, from the corpus-wide counts of the block's pairs."""
    out = texts[["doc_id", *COUNTS, "groups"]].astype({"doc_id": "Int64"})
    first = texts[texts["links"].notna()].iloc[0]
    links, sizes = np.frombuffer(first["links"], np.int32), np.frombuffer(first["word_links"], np.int32)
    values = np.zeros((len(totals), 3), np.int64)
    values[totals["place"]] = np.stack([np.ones(len(totals), np.int64), totals["best"], totals["total"]], 1)
    upto = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(values[links], 0)])
    ends = np.cumsum(sizes)
    of_word = upto[ends] - upto[ends - sizes]
    sums = np.array([of_word[np.frombuffer(words, np.int32)].sum(0) for words in texts["words"]])
    out["n_links"], out["n_best"], out["count_sum"] = sums.T
    return out[[c.split()[0] for c in WEIGHED.split(", ")]]


def aligned(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, digest: bool = False) -> DataFrame:
    """One row for each of ``docs``: its groups of tokens, and how usual its links are in the corpus.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``, or the SHA-256 of that with ``digest``.  ``n_best`` counts the
    links whose pair is the most frequent one of its second id; ``count_sum`` adds up the pairs' counts.
    The tokenizers are paths that every executor can read.
    """
    job = uuid.uuid4().hex
    texts = staged(
        docs.select("doc_id", "text").mapInPandas(
            lambda batches: align_blocks(batches, byte_tokenizer, piece_tokenizer, job, digest), ALIGNED
        ),
        "aligned-texts",
    )
    own = texts.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "uses")).alias("place", "pair"))
    own = own.select(F.col("block").alias("of"), "place", F.col("pair.pairs").alias("pair"), F.col("pair.uses").alias("uses"))
    second = Window.partitionBy(F.col("pair") % FIRST)  # as many rows as the first tokenizer has ids, at most
    totals = own.groupBy("pair").agg(F.sum("uses").alias("total"))
    totals = totals.withColumn("best", (F.col("total") == F.max("total").over(second)).cast("long"))
    back = own.join(totals, "pair").select("of", "place", "total", "best")
    return texts.groupBy("block").cogroup(back.groupBy("of")).applyInPandas(weigh_links, WEIGHED)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two public tokenizers over the whole corpus; groups are given by their hash."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return aligned(documents(spark, data_dir), *paths, digest=True).withColumnRenamed("groups", "groups_sha256")
