"""Personal data written out in words, and very long texts; all texts are made up."""

import time

import pytest

from sylva.llm import pii


def found(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.spans for r in sorted(pii.with_personal_data(rows).collect())]


@pytest.mark.parametrize("text", ["write to jane (AT) example.com today", "mail jane.doe [At] example [dot] org please"])
def test_capitals_make_no_difference(spark, text):
    upper, lower = found(spark, text, text.replace("AT", "at").replace("At", "at"))
    assert upper == lower and upper.startswith("email:")


def test_a_text_of_many_numbers_takes_seconds():
    model, numbers = pii.trained()
    text = " ".join(str(i % 977) for i in range(200_000))
    start = time.process_time()
    (words,) = pii.stretches(text)
    assert len(words) == 200_000 and time.process_time() - start < 10


def test_overlaps_are_found_in_merged_stretches():
    assert pii.merged([(5, 9), (0, 3), (8, 12), (12, 13), (20, 21)]) == ([0, 5, 20], [3, 13, 21])
