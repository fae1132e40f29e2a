"""Readers for the raw audit feed and the side tables a previous load left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.schemas import ENVELOPE, PAGE
from trailscope.session import ensure_utc, table_path


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Envelope rows from a Parquet export (one row per delivered envelope)."""
    ensure_utc(spark)
    return spark.read.schema(ENVELOPE).parquet(path)


def unpack_pages(pages: DataFrame) -> DataFrame:
    """Envelope rows of pages (``PAGE``) that hold theirs as a list; works on streams too."""
    own = ("page_id", "delivered_at")
    return pages.select(*own, F.explode("Events").alias("e")).select(
        *[F.col(f.name if f.name in own else f"e.{f.name}").alias(f.name) for f in ENVELOPE.fields])


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Envelope rows from JSON page files of the form ``{"Events": [...]}``.

    Each file line is one page with its ``page_id`` and ``delivered_at``; the
    page's events are flattened to one row per envelope.
    """
    ensure_utc(spark)
    return unpack_pages(spark.read.schema(PAGE).json(path))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``name`` from ``folder``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def trail_events(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed table ``trail_events`` of ``folder``."""
    return read_envelopes(spark, table_path(folder, "trail_events"))


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Days a previous load recorded as done: ``ingested_date``, ``execution_time``."""
    return read_table(spark, folder, "load_ledger")


def known_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Identity dictionary left by earlier loads."""
    return read_table(spark, folder, "known_identities")


def trace_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that investigators asked to have traced: ``ticket_id``, ``request_id``."""
    return read_table(spark, folder, "trace_requests")
