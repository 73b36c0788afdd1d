"""The corpus operators against brute force on small tables; all texts are made up."""

import hashlib
import random
import re
import textwrap
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.llm import licenses, pii, repeats, sharding, suffixes, url_lists

SCHEMA = "doc_id long, text string, lang string, source string, kept string, row string"


@pytest.fixture(scope="module")
def rows():
    """Random prose with copies, edited copies, a long text, and odd rows."""
    draw = random.Random(11)
    words = ["".join(draw.choice("abcdeßé") for _ in range(draw.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choice(words) + draw.choice(["", "", "", ".", "\n"]) for _ in range(n))
    texts = [prose(draw.randint(30, 150)) for _ in range(40)]
    texts += [texts[0], texts[0].upper(), texts[1] + " more", texts[2].replace("a", "A", 1), prose(6000)]
    texts += ["", None, " \n ", "one two", "x" * 500, "ab " * 200, texts[3][40:300] + prose(40), prose(40) + texts[3][:300]]
    table = [(i, t, ["en", None][i % 2], ["s1", "s2", None][i % 3], "k", "r") for i, t in enumerate(texts)]
    return [*table, table[5], table[5], (None, texts[6], "en", "s1", None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_shards_are_even_and_keep_groups_together(spark):
    table = spark.range(1000).select(F.col("id").alias("row"), F.expr("CASE WHEN id < 300 THEN 'hot' WHEN id < 900 THEN string(id % 200) END").alias("key"))
    found = sharding.balanced_shards(table, table, shards=7).join(table, "row").collect()
    slots, groups = {}, {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
        groups.setdefault(row.key, set()).add(row.shard)
    assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} <= {142, 143}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(shards) > 1 for key, shards in groups.items() if key not in (None, "hot")) <= 14


def test_suffix_arrays():
    draw = random.Random(3)
    for _ in range(150):
        text = [draw.randint(1, draw.choice((1, 2, 5))) for _ in range(draw.randint(1, 50))] + [0]
        assert suffixes.suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_removed_bytes_match_brute_force(docs, rows):
    found = {(r.doc_id, r.n_bytes): r for r in repeats.without_repeats(docs).collect()}
    seen, done = set(), set()
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")):
        data = (text or "").encode()
        if (doc_id, len(data)) in done:
            continue
        done.add((doc_id, len(data)))
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        row = found[doc_id, len(data)]
        assert row.n_removed == sum(gone)
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g)


def test_personal_data_patterns(spark):
    texts = ["write a.b@mail.example.com, or call +1 (555) 123-4567", "10.0.0.255 and 10.0.0.256", "4111 1111 1111 1111 4111", "card 4111-1111-1111-1111.", "@@" + "a" * 5000, None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in pii.with_personal_data(table).collect()}
    assert found == {0: (1, 0, 0, 1), 1: (0, 1, 0, 0), 2: (0, 0, 0, 0), 3: (0, 0, 1, 0), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0)}


def test_the_chain_labels_rows_it_has_not_seen():
    model, numbers = pii.trained()
    table = pii.labelled_table(300, seed=99)
    decoded = model.decode([pii.feature_rows(words, numbers) for words, _ in table])
    right = [pii.LABELS[int(a)] == b for tags, (_, labels) in zip(decoded, table) for a, b in zip(tags, labels)]
    assert np.mean(right) > 0.97


def test_licences(spark):
    bsd = [licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    texts = ["Some code.\nReleased under the MIT License.\nMore", "\n".join(" ".join(bsd[:1] + [s + "." for s in bsd[1:]]).split(" ")), " ".join(bsd[:1] + [s + "." for s in bsd[1:3]]), "no licence here", None]
    found = {r.doc_id: r.licences for r in licenses.with_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: ["MIT"], 1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: [], 4: []}
    assert all(any(anchor in text.lower() for anchor in licenses.ANCHORS) for text in licenses.known_sentences().values())


def test_wrapped_licence_texts(spark):
    grant, kept = (textwrap.fill(licenses.SENTENCES[k], 78) for k in ("mit-grant", "mit-notice-kept"))
    gpl = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n"
    texts = {
        f"MIT License\n\nCopyright (c) 2020 Some One\n\n{grant}\n\n{kept}.\n": "MIT",
        "/*\n * " + f"Copyright (c) 2020 Some One\n\n{grant}\n\n{kept}.".replace("\n", "\n * ") + "\n */": "MIT",
        gpl.format(";", 2): "GPL-2.0-or-later", gpl.format(",", 2): "GPL-2.0-or-later",
        gpl.format(";", 3): "GPL-3.0-or-later", gpl.format(",", 3): "GPL-3.0-or-later",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one.": "MPL-2.0",
    }
    found = licenses.with_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {i: [name] for i, name in enumerate(texts.values())}
    assert not any(re.search(licenses.SENTENCE_END, text) for name, text in licenses.SENTENCES.items())


def test_captures_are_held_against_the_list_of_their_day(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = [("spam", "Bad.org", day(5), "add"), ("spam", "bad.org", day(9), "remove"), ("spam", None, day(1), "add")]
    captures = [(1, "http://www.bad.org/x", day(4)), (2, "https://a.bad.org:80/", day(5)), (3, "http://bad.org", day(9)), (4, "http://notbad.org", day(6)), (5, None, day(6)), (6, "http://bad.org", None)]
    found = url_lists.judged_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, domain string, entered_at timestamp, action string"),
    )
    assert {r.page_id: r.kept for r in found.collect()} == {1: True, 2: False, 3: True, 4: True, 5: True, 6: True}
