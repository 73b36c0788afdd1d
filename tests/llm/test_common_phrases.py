"""A phrase in ever new surroundings; all texts are made up."""

import random

from pyspark.sql import functions as F

from sylva.llm import repeats


def test_a_common_phrase_makes_no_large_shard(spark):
    draw = random.Random(4)
    noise = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    phrase = noise(90)
    texts = [noise(80) + phrase + noise(80) for _ in range(60)]
    texts += [texts[3][20:200] + noise(50), noise(30) + texts[7][60:230], phrase * 4]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = ["doc_id", "n_removed", "n_spans", "kept_sha256"]
    found = sorted(repeats.without_repeats(docs, shard_bytes=1000).select(columns).collect())
    seen, removed = set(), []
    for text in texts:
        gone = set()
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(text[i : i + 100])
        removed.append(len(gone))
    assert [r.n_removed for r in found] == removed
    assert found == sorted(repeats.without_repeats(docs).select(columns).collect())
    pieces = spark.createDataFrame([(k, 400) for k in (1, 1, 1, 2, 2)], "key long, size int")
    assert [r.key for r in repeats.crowded_keys(pieces, 1000).where(F.col("key") > 0).collect()] == [1]
