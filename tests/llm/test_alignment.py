"""Token alignment against tokens walked one by one; the texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from sylva.llm import alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_shared_cuts_are_the_common_ends():
    draw = random.Random(3)
    for size in [1, 2, 3, 10, 400]:
        a, b = ({draw.randrange(1, 2 * size + 1) for _ in range(size)} | {2 * size + 1} for _ in "ab")
        a, b = np.array(sorted(a)), np.array(sorted(b))
        assert a[alignment.shared_cuts(a, b)].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def walked(text, a, b):
    """Groups as text, and linked pairs, from every token's first and last byte."""
    ids = a.encode(text or ""), b.encode(text or "")
    if not text or any(kind.spelled(own) != (" " + text).encode() for kind, own in zip((a, b), ids, strict=True)):
        return "", []
    ends = [np.cumsum(kind.sizes[own]).tolist() for kind, own in zip((a, b), ids, strict=True)]
    shared, groups, start = sorted(set(ends[0]) & set(ends[1])), [], 0
    for cut in shared:
        groups.append("|".join(",".join(str(i) for i, e in zip(own, end, strict=True) if start < e <= cut) for own, end in zip(ids, ends, strict=True)))
        start = cut
    links = [
        (i, j) for i, e in zip(ids[0], ends[0], strict=True) for j, f in zip(ids[1], ends[1], strict=True)
        if max(e - a.sizes[i], f - b.sizes[j]) < min(e, f)
    ]
    return ";".join(groups), links


@pytest.mark.parametrize("partitions", [1, 3])
def test_groups_links_and_counts(spark, partitions):
    texts = [
        "The cat's pyjamas", "the  cat\n\n sat.  ", " \t", "", None, "naïve café — 東京 👍🏽", "don't don't don't", "a▁b c",
        "<|endoftext|> <s> <0x41>", "\n\na", "x" * 300, "1234567 3.14", "the cat's pyjamas", "   b　", "end.\n  Next",
    ]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    found = alignment.aligned(spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions), *PATHS).collect()
    a, b = alignment.byte_tokens(PATHS[0]), alignment.piece_tokens(PATHS[1])
    each = [walked(text, a, b) for _, text in rows]
    uses = Counter(link for _, links in each for link in links)
    most = {second: max(n for (_, j), n in uses.items() if j == second) for _, second in uses}
    expected = [
        (i, groups, len(links), sum(uses[link] == most[link[1]] for link in links), sum(uses[link] for link in links))
        for (i, _), (groups, links) in zip(rows, each, strict=True)
    ]
    assert Counter((r.doc_id, r.groups, r.n_links, r.n_best, r.count_sum) for r in found) == Counter(expected)
    for r in found:
        groups = [g.split("|") for g in r.groups.split(";") if g]
        assert (r.n_a, r.n_b, r.n_groups) == (*(sum(len(g[k].split(",")) for g in groups) for k in (0, 1)), len(groups))


def test_a_space_at_the_end_is_a_token(spark):
    texts = ["a ", "the cat ", "cat", "end.\n "]
    found = alignment.aligned(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), *PATHS).collect()
    a, b = alignment.byte_tokens(PATHS[0]), alignment.piece_tokens(PATHS[1])
    assert {r.doc_id: r.groups for r in found} == {i: walked(text, a, b)[0] for i, text in enumerate(texts)}
    assert all(r.n_a for r in found)


def test_an_empty_table_gives_an_empty_result(spark):
    assert alignment.aligned(spark.createDataFrame([], "doc_id long, text string"), *PATHS).collect() == []
