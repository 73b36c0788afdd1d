"""Personal data in texts: fixed patterns, and a conditional random field for the rest.

E-mail addresses, IP addresses, payment cards and international phone numbers follow
patterns that can be checked.  Phone numbers without a country code and addresses
written as ``name (at) host`` don't; a linear-chain conditional random field finds them
from the shapes of a word and its neighbours.  It is trained on a small labelled table,
built by rule, and decodes a batch of texts at once.

The chain runs over every word with a digit or an at sign and the words around it; in
prose between those there is nothing to label.  A null text is empty, and repeated rows
give repeated results.  An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import random
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from sylva.llm.common import documents
from sylva.llm.crf import ChainModel, fit

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int]


def email_spans(text: str) -> list[Span]:
    """Every at sign is tried once, so a long run of letters costs no more than its length."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            spans.append((start, free))
        at = text.find("@", free)
    return spans


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Spans of the four kinds that follow a fixed pattern and pass its check."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    found["email"] = email_spans(text)
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found["ip"].append(m.span())
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := only_digits(m[0])) <= 19 and passes_luhn(digits):
            found["card"].append(m.span())
    for m in PHONE.finditer(text):
        if 9 <= len(only_digits(m[0])) <= 15:
            found["phone"].append(m.span())
    return found


# --- Word-shape features -------------------------------------------------------------

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: From a word's first digit, at sign or written-out at sign to its end.
TELLING = re.compile(r"(?:[0-9@]|[(\[](?i:at|dot)[)\]])[^\x20\x09-\x0D]*+")
CONTEXT = 2
LABELS = ("", "email", "phone")
CUES = frozenset("call phone tel telephone mobile cell fax dial ring number contact email e-mail mail write reach".split())
EDGES = ".,;:!?\"'#*$%&|<>"
SPACES = " \t\n\x0b\f\r"


def shape(word: str) -> tuple[str, str]:
    """A word's full shape, and a coarse one that also fits words never seen.

    Letters become ``a`` and digits ``9``; runs of letters count once, runs of digits up
    to five.
    """
    core = word.strip(EDGES).lower()
    if core in CUES:
        return f"cue {core}", "cue"
    full = re.sub(r"9{6,}", "99999", re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", core)))
    digits = sum(c.isdigit() for c in core)
    kind = "number" if digits and not core.strip("0123456789()-./") else "mixed" if digits else "word"
    return full, f"{kind} {min(digits, 13) // 3}"


def features(words: list[str]) -> list[list[str]]:
    """For each word, both shapes of itself and of its neighbours."""
    shapes = [("edge", "edge"), *map(shape, words), ("edge", "edge")]
    return [
        [f"{side}{level}{shapes[i + side][level]}" for side in (-1, 0, 1) for level in (0, 1)]
        for i in range(1, len(words) + 1)
    ]


def labelled_table(size: int = 900, seed: int = 5) -> list[tuple[list[str], list[str]]]:
    """Made-up snippets with a label for each word, drawn from a few forms."""
    draw = random.Random(seed)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    letters = lambda: "".join(draw.choice("abcdefghinorstu") for _ in range(draw.randint(2, 9)))
    phones = (
        lambda: f"{number(3)}-{number(3)}-{number(4)}", lambda: f"({number(3)}) {number(3)}-{number(4)}",
        lambda: f"0{number(3)} {number(3)} {number(4)}", lambda: f"0{number(2)}/{number(7)}", lambda: f"{number(3)}.{number(3)}.{number(4)}",
    )
    emails = (
        lambda: f"{letters()}.{letters()} (at) {letters()}.com", lambda: f"{letters()} [at] {letters()} [dot] org",
        lambda: f"{letters()}{number(2)}(at){letters()}.net",
    )
    others = (
        lambda: f"in {draw.randint(1900, 2030)}", lambda: f"{number(4)}-{number(2)}-{number(2)}", lambda: f"{number(2)}:{number(2)}",
        lambda: f"{number(1)}.{number(2)}", lambda: f"version {number(1)}.{number(1)}.{number(1)}", lambda: f"{number(1)},{number(3)},{number(3)}",
        lambda: f'token = "{draw.getrandbits(160):040x}"', lambda: number(draw.randint(1, 18)), lambda: f"{letters()}{number(3)}",
        lambda: f"{letters()}@{letters()}.com", lambda: f"{number(3)}.{number(3)}.{number(2)}.{number(3)}", lambda: f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}",
        lambda: f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}", lambda: f"{number(4)} {number(4)} {number(4)} {number(4)}", lambda: letters(),
    )
    rows = []
    for _ in range(size):
        kind = draw.choice(("", "", "email", "phone"))
        value = draw.choice({"": others, "email": emails, "phone": phones}[kind])().split()
        before = [draw.choice(sorted(CUES)) if draw.random() < 0.3 else letters() for _ in range(draw.randint(0, CONTEXT))]
        after = [letters() for _ in range(draw.randint(0, CONTEXT))]
        value[-1] += draw.choice(("", "", ".", ",", "###"))
        rows.append((before + value + after, [""] * len(before) + [kind] * len(value) + [""] * len(after)))
    return rows


def feature_rows(words: list[str], numbers: dict[str, int]) -> np.ndarray:
    return np.array([[numbers.get(f, 0) for f in own] for own in features(words)], np.int64)


@functools.cache
def trained() -> tuple[ChainModel, dict[str, int]]:
    """The model fitted to the labelled table, and its features' rows."""
    table = labelled_table()
    names = sorted({f for words, _ in table for own in features(words) for f in own})
    numbers = {name: i for i, name in enumerate(names, 1)}
    model = fit(
        [feature_rows(words, numbers) for words, _ in table],
        [np.array([LABELS.index(t) for t in tags]) for _, tags in table],
        len(numbers) + 1, len(LABELS),
    )
    return model, numbers


def stretches(text: str) -> list[list[Span]]:
    """Telling words with the words around them; stretches that touch are one."""
    found: list[list[Span]] = []
    for m in TELLING.finditer(text):
        start = m.start()
        while start and text[start - 1] not in SPACES:
            start -= 1
        own = [(start, m.end())]
        at = start
        floor = found[-1][-1][1] if found else 0
        for _ in range(CONTEXT):
            while at > floor and text[at - 1] in SPACES:
                at -= 1
            end = at
            while at > floor and text[at - 1] not in SPACES:
                at -= 1
            if at < end:
                own.insert(0, (at, end))
        touches = found and not text[floor:own[0][0]].strip(SPACES)
        if touches:
            found[-1].extend(own)
        else:
            found.append(own)
    for own in found:
        at = own[-1][1]
        for _ in range(CONTEXT):
            if not (m := WORD.search(text, at)):
                break
            own.append(m.span())
            at = m.end()
    return found


def chain_spans(texts: list[str], model: ChainModel, numbers: dict[str, int]) -> list[list[tuple[str, int, int]]]:
    """What the chain labels in each text, without marks at either end."""
    where = [(i, words) for i, text in enumerate(texts) for words in stretches(text)]
    decoded = model.decode([feature_rows([texts[i][a:b] for a, b in words], numbers) for i, words in where])
    spans: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (i, words), tags in zip(where, decoded, strict=True):
        at = 0
        while at < len(tags):
            end = at
            while end < len(tags) and tags[end] == tags[at]:
                end += 1
            if tags[at]:
                start, stop = words[at][0], words[end - 1][1]
                core = texts[i][start:stop]
                start += len(core) - len(core.lstrip(EDGES))
                stop -= len(core) - len(core.rstrip(EDGES))
                if start < stop:
                    spans[i].append((LABELS[tags[at]], start, stop))
            at = end
    return spans


def merged(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that ``spans`` cover together, ascending."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans[kind]))


FOUND = (
    "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
)


def scan(batches: Iterator[pd.DataFrame], model: ChainModel, numbers: dict[str, int]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [text or "" for text in batch["text"]]
        rows = []
        for doc_id, text, more in zip(batch["doc_id"].astype("Int64"), texts, chain_spans(texts, model, numbers), strict=True):
            spans = pattern_spans(text)
            counts = [len(spans[kind]) for kind in KINDS]
            base = listed(spans)
            starts, ends = merged([span for own in spans.values() for span in own])
            for kind, start, end in more:  # these don't overlap each other
                before = bisect_left(starts, end)
                if not before or ends[before - 1] <= start:
                    spans[kind].append((start, end))
            rows.append((doc_id, *counts, hashlib.sha256(base.encode()).hexdigest(), listed(spans)))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")]).astype({"doc_id": "Int64"})


def with_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with its counts of pattern spans and all spans found.

    ``spans`` lists ``kind:start:end`` in code points; ``base_sha256`` is the hash of that
    list for the fixed patterns alone.
    """
    model, numbers = trained()
    return docs.select("doc_id", "text").mapInPandas(lambda batches: scan(batches, model, numbers), FOUND)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the whole corpus."""
    return with_personal_data(documents(spark, data_dir))
