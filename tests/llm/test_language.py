"""Language by cross-parsing: phrase counts against a plain search, accuracy on held-out texts, odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trailscope.llm import language


def phrases(text: bytes, sample: bytes) -> int:
    """Phrases of a piece of text, each the longest that occurs in the sample, or one byte that doesn't."""
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start:end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def test_phrases_equal_a_plain_search():
    draw = random.Random(3)
    make = lambda n, some: "".join(draw.choice(some) for _ in range(n))
    samples = {"a": make(300, "ab "), "b": make(200, "abcé") + language.JOINT + make(90, "bcd"), "c": "x"}
    texts = [" ", "a", make(2000, "abcdé "), make(700, "ab "), make(language.PIECE, "xé"), "€", "日本" * 300]
    found = language.phrases(language.build(samples), pa.array(["skipped", *texts]).slice(1))
    for text, row in zip(texts, found):
        data = text.encode()
        pieces = [data[i:i + language.PIECE] for i in range(0, len(data), language.PIECE)]
        assert row.tolist() == [sum(phrases(piece, samples[name].encode()) for piece in pieces) for name in sorted(samples)]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up words of three languages with letters of their own frequency, and odd rows."""
    draw = random.Random(4)
    kinds = {"one": ["ka", "ri", "to"], "two": ["lé", "ri", "mu"], "drei": ["schö", "to", "ung"]}
    text = lambda lang, n: " ".join("".join(draw.choice(kinds[lang]) for _ in range(draw.randrange(1, 5))).title() for _ in range(n))
    rows = [(i, text(lang, 3 + i % 40), lang, "x", 0.5) for i, lang in enumerate(list(kinds) * 60)]
    odd = [None, "", " \n", "12 + 3 = 15!", "²", "日本語", "a", text("two", 30000), "\0 Karito"]
    rows += [(1000 + i, t, None if i % 2 else "one", None, None) for i, t in enumerate(odd)] + [(None, "karito", None, None, None)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score double").repartition(3)


def test_held_out_texts_are_told_apart(documents):
    found = language.languages(documents, F.col("doc_id") % 2 == 0).collect()
    assert len(found) == documents.count() and all(0 <= row.score <= 1 for row in found)
    best = {row.doc_id: row.lang_pred for row in found}
    given = {row.doc_id: row.lang for row in documents.where("doc_id < 180").collect()}
    assert np.mean([best[i] == lang for i, lang in given.items() if i % 2]) > 0.95
    assert [best[1000 + i] for i in range(5)] == ["und"] * 5
    assert best[1005] != "und" and best[1007] == "two" and best[None] == "one"


def test_nothing_to_learn_from_and_no_rows(documents):
    assert {row.lang_pred for row in language.languages(documents, F.lit(False)).collect()} == {"und"}
    assert language.languages(documents.limit(0)).count() == 0
