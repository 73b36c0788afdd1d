"""Language identification: sums over segmentations, held-out accuracy and odd rows; the texts are made up."""

import random

import numpy as np
import pytest

from sylva.llm import languages

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {"en": "the ing and ly ed wh sh", "de": "ein sch und keit ge ung pf", "fr": "eau que les oi ou ment è"}


def segmentations(word, pieces):
    """Every way to cut ``word`` into ``pieces`` or single letters."""
    if not word:
        yield []
    for i in range(1, len(word) + 1):
        if i == 1 or word[:i] in pieces:
            yield from ([word[:i], *rest] for rest in segmentations(word[i:], pieces))


def test_forward_pass_adds_up_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "bab", "▁ab"]
    chance = np.random.default_rng(1).uniform(0.01, 0.2, (len(pieces) + 1, 2))
    number = {p: i for i, p in enumerate(pieces)}
    words, finder = ["abab", "b", "babé", "aaaaaa", "bab"], languages.Pieces(pieces)
    each = [[np.prod([chance[number.get(p, -1)] for p in cut], 0) for cut in segmentations("▁" + w, number)] for w in words]
    assert np.allclose(np.exp(languages.log_probabilities(words, finder, chance)), [np.sum(e, 0) for e in each])

    uses, weights = np.zeros(len(pieces) + 1), np.arange(1.0, 6)
    for word, weight, chances in zip(words, weights, each, strict=True):
        total = np.sum(chances, 0)[0]
        for cut, own in zip(segmentations("▁" + word, number), chances, strict=True):
            for p in cut:
                uses[number.get(p, -1)] += weight * own[0] / total
    assert np.allclose(languages.expected_uses(words, weights, finder, chance[:, [0]]), uses)


def prose(lang, draw, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 3))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def fitted(spark):
    draw = random.Random(5)
    rows = [(i, prose(lang, draw, 30), lang, "s") for i, lang in enumerate(list(SYLLABLES) * 30)]
    rows += [(None, None, "en", None), (1, "", None, None), (1, "12", "de", None)]
    pieces = languages.vocabulary(languages.default_pieces())
    return pieces, *languages.fit(spark.createDataFrame(rows, SCHEMA), pieces)


def test_unseen_texts(spark, fitted):
    draw = random.Random(6)
    rows = [(i, prose(lang, draw, 1 + i % 9 * 3), None, lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    rows += [(i, text, None, "und") for i, text in enumerate([None, "", " 12 ³ !", "\n"])]
    rows += [(None, prose("de", draw, 20).upper(), None, "de"), (7, "schein" * 50_000, None, "de")]
    found = languages.identify(spark.createDataFrame(rows, SCHEMA), *fitted, "doc_id", "source").collect()
    assert len(found) == len(rows)
    assert sum(r.lang_pred == r.source for r in found) >= 0.97 * len(rows)
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.source == "und")
    assert all(1 / 3 <= r.score <= 1 for r in found if r.source != "und")


def test_nothing_to_learn_from_and_empty_tables(spark, fitted):
    pieces = fitted[0]
    nothing = spark.createDataFrame([], SCHEMA)
    langs, chance = languages.fit(nothing, pieces)
    some = spark.createDataFrame([(1, "text", None, None)], SCHEMA)
    assert [tuple(r) for r in languages.identify(some, pieces, langs, chance, "doc_id").collect()] == [(1, "und", 0.0)]
    assert languages.identify(nothing, *fitted, "doc_id").collect() == []
