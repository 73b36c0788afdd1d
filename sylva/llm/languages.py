"""Telling a text's language from the pieces its words can be cut into.

Each language has a probability for every piece of a fixed public vocabulary.  A word can
be cut into pieces in many ways; its probability is the sum over all of them, which a
forward pass over its letters adds up.  A text is as probable as its words together.

The probabilities are learnt by expectation maximisation on labelled texts: each round
counts how often a piece is expected in all segmentations of a language's words.  Spark
counts the words and spreads the rounds; only the piece probabilities, one number for each
piece and language, pass through the driver.

Words are runs of letters in lower case; a run of over ``LONGEST`` letters goes on as a
further word.  Texts that are null or have no letter are ``und``, as are all texts if
there is nothing to learn from.  Between equally probable languages the first in
alphabetical order wins.  Repeated rows count each time; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import documents, staged, text_blocks

LONGEST = 24
LETTERS = re.compile(rf"[^\W\d_]{{1,{LONGEST}}}")
#: A word begins with this sign, as in the vocabulary.
START = "▁"
#: Texts of each language to learn from, about; chosen by a hash of their id.
TRAINING_TEXTS = 4000
ROUNDS = 4
#: More labels than that aren't languages; fewer fit the driver with all their probabilities.
MOST_LANGUAGES = 500
#: Expected count that every piece has from the start, and the probability of a letter outside the vocabulary.
SMOOTHING, RARE_LETTER = 0.1, 1e-8
#: Words that a Python worker remembers at a time, and those it works on at once.
REMEMBERED, CHUNK = 2_000_000, 20_000
UNKNOWN = "und"


def vocabulary(path: str) -> list[str]:
    """The pieces of a public tokenizer that words in lower case can have, in its order."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return [p for p in pieces if p == p.lower() and (p == START or p.removeprefix(START).isalpha()) and len(p) <= LONGEST]


class Pieces:
    """Finds the pieces in words: those of the vocabulary, and one for any other letter."""

    def __init__(self, pieces: list[str]) -> None:
        self.count = len(pieces) + 1
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in sorted({len(p) for p in pieces}):
            own = [i for i, p in enumerate(pieces) if len(p) == length]
            keys = np.array([pieces[i] for i in own], f"U{length}")
            order = np.argsort(keys)
            self.by_length[length] = keys[order], np.array(own)[order]

    def ends(self, words: np.ndarray) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
        """For each number of letters read: the pieces ending there, as length, rows of words and piece numbers.

        ``words`` are of one length, each with ``START`` in front.
        """
        size = words.dtype.itemsize // 4
        letters = words.view("U1").reshape(len(words), size)
        found: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(size + 1)]
        for length, (keys, numbers) in self.by_length.items():
            for end in range(length, size + 1):
                part = np.ascontiguousarray(letters[:, end - length : end]).view(f"U{length}").ravel()
                at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
                hit = keys[at] == part
                if length == 1:
                    found[end].append((1, np.arange(len(words)), np.where(hit, numbers[at], self.count - 1)))
                elif hit.any():
                    found[end].append((length, np.flatnonzero(hit), numbers[at[hit]]))
        return found


def same_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of equal length, and the words with ``START`` in front, in bounded chunks."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        for i in range(0, len(own), CHUNK):
            at = own[i : i + CHUNK]
            yield at, np.array([START + words[j] for j in at], f"U{size + 1}")


def forward(found: list, probability: np.ndarray, rows: int) -> np.ndarray:
    """Summed probability of all segmentations up to each letter: letters read, word, language."""
    reached = np.zeros((len(found), rows, probability.shape[1]))
    reached[0] = 1
    for end, pieces in enumerate(found):
        for length, at, numbers in pieces:
            reached[end, at] += reached[end - length, at] * probability[numbers]
    return reached


def log_probabilities(words: list[str], pieces: Pieces, probability: np.ndarray) -> np.ndarray:
    """The log probability of each word in each language, summed over its segmentations."""
    out = np.zeros((len(words), probability.shape[1]))
    for at, own in same_length(words):
        out[at] = np.log(forward(pieces.ends(own), probability, len(own))[-1])
    return out


def expected_uses(words: list[str], weights: np.ndarray, pieces: Pieces, probability: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``words`` of one language, over all their segmentations."""
    uses = np.zeros(pieces.count)
    for at, own in same_length(words):
        found = pieces.ends(own)
        reached = forward(found, probability, len(own))[:, :, 0]
        share = np.zeros_like(reached)  # of a word's probability that passes this place, over that reached here
        share[-1] = weights[at] / reached[-1]
        for end in range(len(found) - 1, 0, -1):
            for length, rows, numbers in found[end]:
                passed = share[end, rows] * probability[numbers, 0]
                share[end - length, rows] += passed
                uses += np.bincount(numbers, passed * reached[end - length, rows], pieces.count)
    return uses


def words_of(text: str) -> list[str]:
    return LETTERS.findall(text.lower())


def training_words(labelled: DataFrame, texts: int) -> DataFrame:
    """How often each language's words occur (``lang, word, n``) in about ``texts`` of its texts."""
    sizes = staged(labelled.groupBy("lang").agg(F.count("*").alias("size")), "language-sizes")
    if sizes.count() > MOST_LANGUAGES:
        raise ValueError(f"column lang has over {MOST_LANGUAGES} values")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.join(F.broadcast(sizes), "lang").where(place * F.col("size") < texts)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own, (langs,) in text_blocks(batches, "lang"):
            words = pd.DataFrame({"lang": langs, "word": [words_of(text) for text in own]}).explode("word")
            yield words.dropna().groupby(["lang", "word"], as_index=False).size().rename(columns={"size": "n"})

    return chosen.select("text", "lang").mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame, pieces: list[str], texts: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (``doc_id, text, lang``) and the probability of each piece in each of them."""
    words = staged(training_words(labelled.where("text IS NOT NULL AND lang IS NOT NULL"), texts), "language-words")
    langs = sorted(row.lang for row in words.select("lang").distinct().collect())
    finder = Pieces(pieces)
    probability = np.full((finder.count, len(langs)), 1 / finder.count)
    for _ in range(ROUNDS if langs else 0):

        def uses(batches: Iterator[pd.DataFrame], known: np.ndarray = probability) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for lang, own in batch.groupby("lang"):
                    column = known[:, [langs.index(lang)]]
                    expected = expected_uses(own["word"].tolist(), own["n"].to_numpy(float), finder, column)
                    (used,) = np.nonzero(expected)
                    yield pd.DataFrame({"lang": lang, "piece": used, "uses": expected[used]})

        sums = words.mapInPandas(uses, "lang string, piece int, uses double").groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toPandas()
        counts = np.full(probability.shape, SMOOTHING)
        counts[sums["piece"], [langs.index(lang) for lang in sums["lang"]]] += sums["uses"]
        probability = counts / counts.sum(0)
        # A letter outside the vocabulary tells nothing by itself.
        probability[-1] = RARE_LETTER
    return langs, probability


def identify(docs: DataFrame, pieces: list[str], langs: list[str], probability: np.ndarray, *keep: str) -> DataFrame:
    """Each row's ``keep`` columns with ``lang_pred`` and its probability ``score`` among ``langs``."""

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder, codes, known = Pieces(pieces), {}, np.empty((0, len(langs)))
        for texts, values in text_blocks(batches, *keep):
            split = [words_of(text) for text in texts]
            if len(codes) > REMEMBERED:
                codes, known = {}, known[:0]
            new = list(set().union(*split).difference(codes))
            codes.update(zip(new, range(len(codes), len(codes) + len(new)), strict=True))
            known = np.concatenate([known, log_probabilities(new, finder, probability)])
            logs = np.array([known[[codes[w] for w in words]].sum(0) for words in split])
            odds = np.exp(logs - logs.max(1, keepdims=True))
            best = odds.argmax(1)
            lettered = np.array([any(map(str.isalpha, text)) for text in texts])
            out = pd.DataFrame({c: v for c, v in zip(keep, values, strict=True)})
            out["lang_pred"] = np.where(lettered, np.array(langs, object)[best], UNKNOWN)
            out["score"] = np.where(lettered, 1 / odds.sum(1), 0.0)
            yield out

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    if not langs:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("text", *keep).mapInPandas(predict, f"{fields}, lang_pred string, score double")


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; the others are ``held_out``."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = docs.withColumn("held_out", held_out)
    pieces = vocabulary(default_pieces())
    langs, probability = fit(docs.where(~F.col("held_out")), pieces)
    return identify(docs, pieces, langs, probability, "doc_id", "held_out")
