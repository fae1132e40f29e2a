"""Case-insensitive matching and ordered lists of distinct values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def icontains(col: str | Column, needle: str | Column) -> Column:
    """Substring test that ignores case."""
    n = F.lower(F.lit(needle)) if isinstance(needle, str) else F.lower(needle)
    return F.lower(_c(col)).contains(n)


def icontains_any(col: str | Column, needles: Iterable[str]) -> Column:
    """True when the value contains any of ``needles``, ignoring case."""
    low = F.lower(_c(col))
    out = None
    for n in needles:
        t = low.contains(n.lower())
        out = t if out is None else (out | t)
    return out


def istarts_any(col: str | Column, prefixes: Iterable[str]) -> Column:
    """True when the value starts with any of ``prefixes``, ignoring case."""
    low = F.lower(_c(col))
    out = None
    for p in prefixes:
        t = low.startswith(p.lower())
        out = t if out is None else (out | t)
    return out


def sorted_distinct(col: str | Column) -> Column:
    """Aggregate: distinct non-null values sorted ignoring case, then exactly.

    Partial aggregation keeps one set per group and task, so the work grows with
    the number of distinct values, not with the number of rows.
    """
    c = _c(col)
    pairs = F.array_sort(F.collect_set(F.when(c.isNotNull(), F.struct(F.lower(c).alias("k"), c.alias("v")))))
    return F.transform(pairs, lambda s: s.getField("v"))


def join_list(values: Column, sep: str) -> Column:
    """Join an array of strings with ``sep``; an empty array gives null."""
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def sorted_distinct_join(col: str | Column, sep: str) -> Column:
    """Aggregate: distinct non-null values sorted ignoring case, joined by ``sep``."""
    return join_list(sorted_distinct(col), sep)
