"""Exact top-k search by inner product as a Voronoi join.

Pivots cut the space into cells.  Summaries of the data cells (for each pivot, the
distances of its nearest and of its farthest vector) give every query a lower
bound for its k-th best score before any data moves, and for every group of
queries and every cell the distance from the pivot beyond which a vector can still
matter.  Only those vectors are sent to the group, which is then solved by
itself.  Large groups are cut into blocks of queries and of data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailscope.llm.storage import stored

#: Vectors taken as pivots, and queries and data in one task, about.
PIVOTS = 64
QUERIES = 512
DATA = 1 << 16
#: Data vectors multiplied at a time.
CHUNK = 1 << 13


def whole_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return embeddings.where(x.isNotNull() & finite).select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("vector"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list array; vectors shorter than ``width`` are filled up with 0."""
    length = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < length[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; in floating point where that is exact, since it is much faster."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def nearest(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each row, and the distance to it."""
    far = np.stack([np.linalg.norm(x - p, axis=1) for p in pivots.astype(float)], axis=1)
    cell = far.argmin(axis=1)
    return cell, far[np.arange(len(x)), cell]


def useful_distance(queries: np.ndarray, pivots: np.ndarray, near: np.ndarray, k: int) -> np.ndarray:
    """For each query and cell, how far from the pivot a vector must be to reach the query's k best.

    ``near`` holds each cell's smallest distances, filled up with infinity.  A vector
    at distance d of pivot p scores between q.p - |q| d and q.p + |q| d.
    """
    length = np.maximum(np.linalg.norm(queries.astype(float), axis=1), 1e-9)[:, None]
    at_pivot = queries.astype(float) @ pivots.T.astype(float)
    least = (at_pivot[:, :, None] - length[:, :, None] * near).reshape(len(queries), -1)
    # One more than k, since the query itself may be among them.
    bound = np.partition(least, -k - 1, axis=1)[:, -k - 1][:, None] if least.shape[1] > k else np.full((len(queries), 1), -np.inf)
    return (bound - at_pivot) / length * (1 - 1e-9) - 1e-3  # a margin for rounding


def best(queries: np.ndarray, query_id: np.ndarray, data: np.ndarray, vec_id: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query_id, vec_id, score) of each query's k highest products, ties to the smaller vec_id."""
    top = [np.zeros(0, np.int64)] * 3
    for at in range(0, len(data), CHUNK):
        ids = vec_id[at:at + CHUNK]
        score = products(queries, data[at:at + CHUNK])
        own = query_id[:, None] == ids
        least = np.int64(-(1 << 62))
        score[own] = least
        edge = -np.partition(-score, k - 1, axis=1)[:, k - 1:k] if score.shape[1] > k else least
        row, column = np.nonzero((score >= edge) & ~own)
        merged = [np.concatenate(pair) for pair in zip(top, (row, ids[column], score[row, column]))]
        order = np.lexsort((merged[1], -merged[2], merged[0]))
        row = merged[0][order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        top = [column[order][place < k] for column in merged]
    return query_id[top[0]], top[1], top[2]


def top_k(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of ``data`` with the highest inner product for each query (all, if there are fewer).

    Both tables have ``vec_id`` (long, unique) and ``vector`` (array of long); a vector of
    ``data`` with a query's own vec_id is not among its results.  Shorter vectors count
    as filled up with 0.  A null vec_id must not occur.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller vec_id.
    """
    queries, data = stored(queries.select("vec_id", "vector"), "queries"), stored(data.select("vec_id", "vector"), "vectors")
    width, count = data.agg(F.max(F.size("vector")), F.count("*")).first()
    query_width, query_count = queries.agg(F.max(F.size("vector")), F.count("*")).first()
    width = max(width or 0, query_width or 0, 1)
    groups = min(PIVOTS, query_count // QUERIES + 1)
    sample = [row.vector for row in data.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()]
    pivots = np.unique(matrix(pa.array(sample or [[]], pa.list_(pa.int64())), width), axis=0)
    centres = pivots[np.random.default_rng(0).permutation(len(pivots))[:groups]]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, far = nearest(matrix(batch.column("vector"), width), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(far)], ["vec_id", "vector", "cell", "far"])

    placed = data.mapInArrow(place, "vec_id long, vector array<long>, cell long, far double")
    nearby = placed.select("cell", "far").withColumn("place", F.row_number().over(Window.partitionBy("cell").orderBy("far")))
    near = np.full((len(pivots), k + 1), np.inf)
    for cell, far, number in nearby.where(F.col("place") <= k + 1).collect():
        near[cell, number - 1] = far

    def reach(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full((len(centres), len(pivots)), np.inf)
        for batch in batches:
            x = matrix(batch.column("vector"), width)
            np.minimum.at(least, nearest(x, centres)[0], useful_distance(x, pivots, near, k))
        group, cell = np.nonzero(least < np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(cell), pa.array(least[group, cell])], ["group", "cell", "least"])

    needed = np.full((len(centres), len(pivots)), np.inf)
    for group, cell, least in (queries.mapInArrow(reach, "group long, cell long, least double")
                               .groupBy("group", "cell").agg(F.min("least")).collect()):
        needed[group, cell] = least

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, far = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("cell", "far"))
            for group in range(len(centres)):
                part = batch.filter(pa.array(far >= needed[group, cell]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(part.num_rows, group)), part.column("vec_id"), part.column("vector")],
                                                 ["group", "vec_id", "vector"])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = nearest(matrix(batch.column("vector"), width), centres)[0]
            yield pa.RecordBatch.from_arrays([pa.array(group), *batch.columns], ["group", "vec_id", "vector"])

    schema = "group long, vec_id long, vector array<long>"
    asked = queries.mapInArrow(gather, schema)
    # Every pair of a block of queries and a block of data of a group is a task.
    sizes = {row["group"]: -(-row["count"] // (2 * QUERIES)) for row in asked.groupBy("group").count().collect()}
    query_blocks = F.element_at(F.create_map(*(F.lit(x) for pair in (sizes or {0: 1}).items() for x in pair)), F.col("group"))
    data_blocks = count // DATA + 1

    def in_blocks(df: DataFrame, own: str, own_blocks: object, other: str, other_blocks: object) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), own_blocks)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), other_blocks - 1)))

    keys = ["group", "query_block", "data_block"]
    asked = in_blocks(asked, "query_block", query_blocks, "data_block", F.lit(data_blocks)).groupBy(*keys)
    sent = in_blocks(placed.mapInArrow(send, schema).where(F.col("group").isin(list(sizes))),
                     "data_block", F.lit(data_blocks), "query_block", query_blocks).groupBy(*keys)

    def solve(asked: pa.Table, sent: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if asked.num_rows and sent.num_rows:
            tables = [(matrix(t.column("vector").combine_chunks(), width), t.column("vec_id").to_numpy()) for t in (asked, sent)]
            columns = best(*tables[0], *tables[1], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    found = asked.cogroup(sent).applyInArrow(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
