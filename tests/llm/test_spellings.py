"""Spelling variants against all pairs of words; the words are made up."""

import random
import re
import zlib
from collections import Counter

from sylva.llm import spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_all_pairs(words):
    rows, forms = [], {}
    for word, n in words.items():
        near = [other for other in words if one_edit(word, other)]
        most = min(near, key=lambda w: (-words[w], w), default=None)
        if most and words[most] >= 5 * n:
            forms[word] = most
        rows.append((word, n, len(near)))
    def last(word):
        return last(forms[word]) if word in forms else word
    return {(w, forms.get(w), last(w), n, near, words.get(forms.get(w))) for w, n, near in rows}


def test_every_near_pair_is_found(spark):
    draw = random.Random(9)
    words = {}
    # Few letters, so grams repeat within words and most words have neighbours.
    for _ in range(700):
        word = "".join(draw.choice("aabß") for _ in range(draw.randint(6, 9)))
        words[word] = 5 ** draw.randint(1, 6)
        i = draw.randrange(len(word))
        words[word[:i] + draw.choice(["", "b", "ab", "é"]) + word[i + 1 :]] = draw.randint(5, 40)
    words = {w: n for w, n in words.items() if len(w) >= 6}
    found = spellings.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long").repartition(3))
    assert {tuple(r) for r in found.collect()} == by_all_pairs(words)


def test_pivots_do_not_overlap_and_are_rarest():
    assert spellings.pivots([(0, 5), (1, 1), (2, 9)]) == (0, 2)
    assert spellings.pivots([(0, 5), (1, 1), (3, 9)]) == (1, 3)
    assert spellings.pivots([(0, 1), (4, 7), (6, 2)]) == (0, 6)


def test_words_of_texts(spark):
    rows = [(1, "Grüße GRÜßE grÜße naïveté"), (None, "Résumés, résumés"), (2, None), (2, ""), (2, "short x1longer_longer"), (3, "z" * 5000)]
    rows += [(i, "letters") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = spellings.runs(docs).select(spellings.with_errors(spellings.F.col("run"), spellings.F.col("doc_id")).alias("word"))
    expected = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]{6,}", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            seed = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            at = seed % len(run)
            expected[run[:at] + run[at + 1 :] if seed % 199 == 0 else run] += 1
    assert Counter(r.word for r in found.collect()) == expected
    assert len(expected) > 8  # some errors were put in
    usual = {r.word: r.n for r in spellings.usual_words(found).collect()}
    assert usual == {w: n for w, n in expected.items() if n >= 5 and len(w) >= 6}


def test_an_empty_table_gives_an_empty_result(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
