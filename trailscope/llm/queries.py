"""Jobs over a folder of corpus tables: ``job(spark, folder)`` returns the result.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``
as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.llm import decontamination, language_model, mixing, near_duplicates, quality, toxicity, vector_search, warc
from trailscope.llm import language
from trailscope.llm import page_text as text
from trailscope.llm import repeated_passages as repeats


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word runs."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.words_taken(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and read them back."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all vectors for each vector whose id is divisible by 100."""
    vectors = vector_search.whole_vectors(_table(spark, folder, "embeddings"))
    return vector_search.top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return text.extract_text(_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well a model learnt from most of the documents predicts each of them."""
    return language_model.likelihood_report(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty or more words that documents share with earlier ones."""
    return repeats.repeated_passages(_table(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them; the others are ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.languages(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
