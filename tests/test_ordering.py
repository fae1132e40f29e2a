"""The bucketed previous-event helper equals a plain window, across bucket edges."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trailscope.operators.ordering import with_previous


@pytest.mark.parametrize("bucket_seconds", [600, 60])
def test_with_previous_matches_window(spark, bucket_seconds):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), 1_760_000_000 + rng.randrange(0, 20_000), f"id{i:04d}")
            for i in range(800)]
    rows += [("a", 1_760_000_000, "id-dup1"), ("a", 1_760_000_000, "id-dup0")]
    df = spark.createDataFrame(rows, "k string, t long, event_id string").select(
        "k", F.timestamp_seconds("t").alias("event_time"), "event_id")
    got = with_previous(df, ["k"], bucket_seconds=bucket_seconds).select("k", "event_id", "_prev_time", "_position")
    w = Window.partitionBy("k").orderBy("event_time", "event_id")
    want = df.select("k", "event_id", F.lag("event_time").over(w).alias("_prev_time"),
                     F.row_number().over(w).alias("_position"))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
