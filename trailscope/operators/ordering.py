"""Order-dependent steps (previous event, position) that survive hot groups.

A window over a whole group would sort all of a hot group's events in one
task.  Here each group is cut into time buckets: the window runs per (group,
bucket), and a small per-bucket table, with one row per non-empty bucket,
carries the last event and the running count across bucket edges.  The
result is exact, and no task holds more than one bucket of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], time_col: str = "event_time",
                  tie_col: str = "event_id", bucket_seconds: int = 60) -> DataFrame:
    """Add ``_prev_time`` (time of the previous row in (time, tie) order within ``keys``;
    null for the first) and ``_position`` (1-based position in that order)."""
    keys = list(keys)
    bucket = F.floor(F.unix_seconds(F.col(time_col)) / bucket_seconds)
    b = df.withColumn("_bucket", bucket)
    part = keys + ["_bucket"]
    w = Window.partitionBy(*part).orderBy(F.col(time_col).asc(), F.col(tie_col).asc())
    b = (b.withColumn("_prev_in_bucket", F.lag(F.col(time_col)).over(w))
         .withColumn("_pos_in_bucket", F.row_number().over(w)))
    buckets = df.withColumn("_bucket", bucket).groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.col(time_col)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    buckets = (buckets
               .withColumn("_before", F.coalesce(
                   F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_prev_bucket_last", F.lag("_last").over(wb))
               .drop("_n", "_last"))
    out = b.join(buckets, on=[b[k].eqNullSafe(buckets[k]) for k in part], how="inner")
    out = out.select(b["*"], buckets["_before"], buckets["_prev_bucket_last"])
    return (out.withColumn("_prev_time", F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_bucket_last")))
            .withColumn("_position", (F.col("_before") + F.col("_pos_in_bucket")).cast("int"))
            .drop("_bucket", "_prev_in_bucket", "_pos_in_bucket", "_before", "_prev_bucket_last"))
