"""Prepare a corpus of documents for training a language model.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from a folder of
Parquet tables and applies STAGES in order.  Each stage is written to the shared
folder and read back by the next, so a lost executor never costs more than one
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailscope.llm import decontamination, mixing, near_duplicates, repeated_passages, toxicity
from trailscope.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likely toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares four fifths of its five-word runs.

    Documents without a doc_id belong to no group and stay.
    """
    groups = near_duplicates.near_duplicates(docs.where("doc_id is not null"), n=5, percent=80)
    # Written first, the list's size is known, and unless it is long the texts need no shuffle.
    others = stored(groups.where("doc_id <> component_id").select("doc_id"), "others-of-groups")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of fifty or more words that an earlier document has."""
    return repeated_passages.cut_repeated(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix all sources to their target weights: the pieces of text that the mix takes, in the order of its schedule."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus: pieces of the documents that all stages keep, in the order to train on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
