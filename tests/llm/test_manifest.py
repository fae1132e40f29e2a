"""The dataset manifest against trees built row by row."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from trailscope.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    """(subroot, root, proof) of each row's index, from the definition."""
    proofs = {i: [] for i in range(len(rows))}

    def tree(nodes):
        while len(nodes) > 1:
            above = []
            for start in range(0, len(nodes), 8):
                run = nodes[start:start + 8]
                for slot, (_, below) in enumerate(run):
                    for i in below:
                        proofs[i].append(([digest for digest, _ in run], slot))
                above.append((sha("".join(digest for digest, _ in run)), [i for _, below in run for i in below]))
            nodes = above
        return nodes[0]

    first = lambda value: (value is not None, value if value is not None else 0)
    order = sorted(range(len(rows)), key=lambda i: ((rows[i][1] or "").encode() if rows[i][1] is not None else b"",
                                                    rows[i][1] is not None, first(rows[i][0]), rows[i][2]))
    order.sort(key=lambda i: rows[i][1] is not None)
    subroots = [tree([(rows[i][2], [i]) for i in part]) for _, part in itertools.groupby(order, key=lambda i: rows[i][1])]
    root = tree(subroots)[0]
    return [(next(digest for digest, below in subroots if i in below), root, proofs[i]) for i in range(len(rows))]


@pytest.mark.parametrize("langs, count", [
    (["en"], 1), (["en"], 9), (["en", "de", None, "", "é"], 700), ([f"l{i}" for i in range(20)], 30)])
def test_proofs_equal_the_definition(spark, langs, count):
    # Ids that repeat or are null, and a column named like one of the result.
    rows = [(None if i % 50 == 49 else i // 2 * 7 % 600, langs[i % len(langs) if i % 3 else 0], sha(str(i // 2)), "old") for i in range(count)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, root string").repartition(5)
    got = [(r.doc_id, r.lang, r.leaf, r.subroot, r.root, [(list(s.digests), s.slot) for s in r.proof])
           for r in manifest.with_proofs(df).collect()]
    want = [row[:3] + result for row, result in zip(rows, expected(rows))]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_changed_rows_miss_the_root(spark):
    df = spark.createDataFrame([(i, "en", f"text {i}") for i in range(100)] + [(100, "de", None)], "doc_id long, lang string, text string")
    proven = manifest.with_proofs(df.withColumn("leaf", manifest.leaf_digest("doc_id", "lang", "text")))
    changed = proven.withColumn("text", F.when(F.col("doc_id") == 7, F.lit("changed")).otherwise(F.col("text")))
    found = manifest.folded_root(manifest.leaf_digest("doc_id", "lang", "text"), F.col("proof"))
    assert [r.doc_id for r in changed.where(found != F.col("root")).collect()] == [7]


def test_leaf_digest_tells_null_empty_and_shifted_text_apart(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("a", ""), ("é", None)], "a string, b string")
    got = [r[0] for r in df.select(manifest.leaf_digest("a", "b")).collect()]
    assert got == [sha("-1:a"), sha("0:1:a"), sha("1:a0:"), sha("2:é-")]


def test_no_rows(spark):
    assert manifest.with_proofs(spark.createDataFrame([], "doc_id long, lang string, leaf string")).count() == 0
