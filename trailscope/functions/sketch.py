"""Approximate distinct counts from mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the sketch's register count: a relative standard error of about
# 1.04 / 2 ** (LG_K / 2), that is 0.8%, so a 5% bound is over six errors away.
LG_K = 14


def approx_distinct(c: Column, lg_k: int = LG_K) -> Column:
    """Approximate number of distinct non-null values of ``c`` in each group.

    Each task builds a small sketch per group (sparse while the group is small)
    and only the sketches are shuffled and merged, so the cost per group stays
    bounded however many rows or distinct values it holds.  The sketch skips
    empty strings, so every value is prefixed to keep the empty string a value
    like any other.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), c.cast("string")), lg_k))
