"""Stages of the corpus pipeline on small made-up tables."""

import collections
import random
from pathlib import Path

import pytest

import corpus_pipeline as pipeline
from trailscope.llm import mixing, near_duplicates, repeated_passages
from trailscope.session import shared_dir

SCHEMA = "doc_id long, text string, source string, n_chars long"


def made_up(draw, n):
    return " ".join(f"{draw.choice(['Tree', 'river', 'stöne'])}{draw.randrange(1000)}" for _ in range(n))


def table(spark, texts, sources="a"):
    rows = [(i, t, sources[k % len(sources)], t and len(t)) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_copies_with_some_text_added_are_dropped(spark):
    draw = random.Random(1)
    text = made_up(draw, 200)
    docs = table(spark, [(1, text), (2, f"{text} {made_up(draw, 30)}"), (3, made_up(draw, 200))])
    assert sorted(row.doc_id for row in pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [1, 3]


def test_mix_delivers_the_text_it_takes(spark):
    draw = random.Random(2)
    texts = [(i, made_up(draw, 400)) for i in range(30)] + [(30, None), (31, " ")]
    docs = table(spark, texts, "abc")
    rows = pipeline.mix_sources(spark, docs, "").collect()
    order = [(row.slot, row.place) for row in rows]
    assert order == sorted(set(order))
    taken, held = collections.Counter(), dict(texts)
    for row in rows:
        assert row.text.split() == held[row.doc_id].split()[row.start:row.start + row.words] and row.n_chars == len(row.text)
        taken[row.source] += row.words
    # The sources are of 4000 words each: part of the last goes, and text of the others is repeated.
    for source, target in {(row.doc_id % 3, row.target) for row in mixing.words_taken(docs).collect()}:
        assert abs(taken["abc"[source]] - target) <= mixing.BLOCK_WORDS
    assert taken["c"] < 4000 < taken["a"]


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_nothing_is_toxic_without_labels_of_both_kinds(spark, tmp_path, labels):
    draw = random.Random(3)
    docs = table(spark, [(i, made_up(draw, 20)) for i in range(5)])
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 5


def test_documents_without_an_id_pass_the_stages(spark):
    draw = random.Random(4)
    text, other = made_up(draw, 128), made_up(draw, 128)
    docs = table(spark, [(None, text), (None, text), (None, other), (1, made_up(draw, 128)), (2, None)])
    assert pipeline.keep_one_of_each_group(spark, docs, "").count() == 5
    found = {word for row in pipeline.mix_sources(spark, docs, "").collect() if row.doc_id is None for word in row.text.split()}
    assert found == {*text.split(), *other.split()}


def test_stages_take_columns_named_like_their_own(spark, tmp_path):
    draw = random.Random(6)
    shared = made_up(draw, 60)
    names = ["toxicity", "words", "slot", "start", "place", "_runs", "component_id", "hub", "blocks", "matches", "size"]
    docs = table(spark, [(i, f"{made_up(draw, 60)} {shared} {made_up(draw, 40)}") for i in range(12)], "ab")
    for name in names:
        docs = docs.withColumn(name, docs.doc_id.cast("string"))
    spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q", made_up(draw, 20))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert all(row[column] == str(row.doc_id) for row in kept.collect() for column in names), name
    mixed = pipeline.mix_sources(spark, docs, str(tmp_path))
    assert mixed.count() and sorted(mixed.columns) == sorted(docs.columns)


def test_finished_stages_leave_no_working_tables(spark):
    """Texts made up for the test."""
    base = Path(shared_dir(spark).removeprefix("file:")) / "trailscope"
    before = set(base.glob("*")) if base.exists() else set()
    words = [" ".join(f"w{i % 3}x{j}" for j in range(80)) for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs, n=5, percent=80).select("component_id").distinct().count() == 3
    assert repeated_passages.cut_repeated(docs).count() == 3
    assert {path.name.rsplit("-", 1)[0] for path in set(base.glob("*")) - before} == {"groups", "runs", "surroundings"}
