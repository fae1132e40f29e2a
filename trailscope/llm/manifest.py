"""Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Rows with equal group form one tree.  In it every eight neighbours (a run) are
hashed into one node, until one node is left; those subroots form another tree,
whose last node is the root.  A row's proof is the runs that lie on its way to the
root: whoever has the row and its proof can compute the root again.

The proofs are built by pointer jumping.  Each run knows the run above it and holds
the runs passed so far.  Joining the runs with themselves appends what the
run above holds and takes over its pointer, so the distance covered doubles, and
a tree over billions of rows takes three or four joins.  All eight rows of a run
share what lies above it, so the rows themselves are joined only once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailscope.llm.storage import stored

#: Nodes that are hashed together.
RUN = 8
#: Tree number of the tree over the groups' subroots.
TOP = -1
#: A proof: each run on the way to the root, from the bottom, and the place in it of the node that the row is under.
PROOF = "array<struct<digests: array<string>, slot: int>>"


def leaf_digest(*columns: str) -> Column:
    """SHA-256 of a row's columns, in lower-case hex: each ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all other nodes of a proof's runs, from the bottom and from left to right."""
    others = F.transform(proof, lambda run: F.array_join(
        F.filter(run["digests"], lambda _, i: i != run["slot"]), ""))
    return F.sha2(F.array_join(others, ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to: equal to the manifest's root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.array_join(
        F.transform(run["digests"], lambda digest, i: F.when(i == run["slot"], node).otherwise(digest)), ""), 256))


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Write ``df`` sorted by ``order`` and add ``place``, the number of rows before each.

    Each task numbers its own range of rows; the ranges' sizes, one row for each task, are summed and added.
    """
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_row", F.monotonically_increasing_id()), name)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(F.shiftright("_row", 33).alias("_range")).agg(F.count("*").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (rows.withColumn("_range", F.shiftright("_row", 33)).join(F.broadcast(ranges), "_range")
            .withColumn("place", F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)).drop("_range", "_before", "_row"))


def _run_of(tree: Column, level: Column, place: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), F.floor(place / RUN).cast("long").alias("run"))


def _grow(nodes: DataFrame, size: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash trees upwards, a level at a time: the runs of each level, and the last node of each tree.

    ``nodes`` has ``tree``, ``size`` (nodes of the tree on this level, ``size`` at most), ``place`` and ``digest``.
    """
    levels, last = [], nodes.where("size = 1").select("tree", "digest")
    while size > 1:
        ordered = F.array_sort(F.collect_list(F.struct("place", "digest")))
        runs = stored(nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / RUN).cast("long").alias("run"))
                      .agg(F.transform(ordered, lambda node: node["digest"]).alias("digests")), "tree-level")
        levels.append(runs)
        nodes = runs.select("tree", F.ceil(F.col("size") / RUN).cast("long").alias("size"), F.col("run").alias("place"),
                            F.sha2(F.array_join("digests", ""), 256).alias("digest"))
        last = last.union(nodes.where("size = 1").select("tree", "digest"))
        size = -(-size // RUN)
    return levels, last


def _linked(levels: list[DataFrame], trees: int) -> DataFrame:
    """All runs of a set of trees with ``id``, ``digests`` and the place of their node in the run above (``above``, ``slot``)."""
    linked = None
    for level, runs in enumerate(levels):
        tree, run = F.col("tree"), F.col("run")
        in_tree = F.col("size") > RUN
        at_top = (tree != TOP) & F.lit(trees > 1)
        above = F.when(in_tree, _run_of(tree, F.lit(level + 1), run)).when(at_top, _run_of(F.lit(TOP), F.lit(0), tree))
        rows = runs.select(F.struct("tree", F.lit(level).alias("level"), "run").alias("id"), "digests", above.alias("above"),
                           (F.when(in_tree, run).otherwise(tree) % RUN).cast("int").alias("slot"))
        linked = rows if linked is None else linked.union(rows)
    return linked


def _jump(runs: DataFrame, height: int) -> DataFrame:
    """Add ``proof``: the runs above each run, up to the root."""
    state, passed = stored(runs.withColumn("proof", F.array().cast(PROOF)), "proofs"), 0
    while passed < height - 1:
        # Pointers lead past ``passed`` levels by now, or into the top tree; nothing lower is asked for.
        ahead = state.where((F.col("id.tree") == TOP) | (F.col("id.level") > passed)).select(
            F.col("id").alias("_id"), F.col("digests").alias("_digests"), F.col("above").alias("_above"),
            F.col("slot").alias("_slot"), F.col("proof").alias("_proof"))
        step = F.array(F.struct(F.col("_digests").alias("digests"), F.col("slot").alias("slot")))
        met = F.col("_id").isNotNull()
        state = stored(state.join(ahead, F.col("above") == F.col("_id"), "left").select(
            "id", "digests", F.col("_above").alias("above"), F.when(met, F.col("_slot")).otherwise(F.col("slot")).alias("slot"),
            F.when(met, F.concat("proof", step, "_proof")).otherwise(F.col("proof")).alias("proof")), "proofs")
        passed = 2 * passed + 1
    return state


def with_proofs(rows: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Build the manifest of ``rows`` and add each row's way to the root.

    ``rows`` needs a digest in ``leaf`` (see ``leaf_digest``) and the columns ``group`` and ``order``.
    Groups follow each other by value, rows of a group by ``order``, nulls first and text by its UTF-8 bytes;
    rows with equal ``order`` follow by ``leaf``.  Each row, also a repeated one, is a leaf of its own.

    Adds ``subroot`` (of the row's group), ``root`` and ``proof`` (of type PROOF); columns of these names
    are replaced.  No rows give no rows.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = numbered(stored(rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"),
                                         F.struct(*kept).alias("row")), "leaves"), ["group", "order", "digest"], "ordered-leaves")
    sizes = leaves.groupBy("group").agg(F.count("*").alias("size"), F.min("place").alias("first"))
    groups = numbered(sizes, ["first"], "groups").withColumnRenamed("place", "tree").withColumnRenamed("group", "_group")
    trees, largest = groups.agg(F.count("*"), F.max("size")).first()
    leaves = stored(leaves.join(groups, F.col("group").eqNullSafe(F.col("_group"))).select(
        "row", "digest", "tree", "size", (F.col("place") - F.col("first")).alias("place")), "placed-leaves")
    lower, subroots = _grow(leaves.select("tree", "size", "place", "digest"), largest or 0)
    subroots = stored(subroots, "subroots")
    upper, roots = _grow(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"),
                                         F.col("tree").alias("place"), "digest"), trees)
    root = roots.first()
    own = F.when(F.col("size") > 1, _run_of(F.col("tree"), F.lit(0), F.col("place"))).otherwise(
        _run_of(F.lit(TOP), F.lit(0), F.col("tree")))
    slot = (F.when(F.col("size") > 1, F.col("place")).otherwise(F.col("tree")) % RUN).cast("int")
    leaves = leaves.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        "row", "subroot", own.alias("own"), slot.alias("slot"))
    if not lower and not upper:  # a single row
        proof = leaves.withColumn("proof", F.array().cast(PROOF))
    else:
        runs = [part for part in (_linked(lower, trees), _linked(upper, trees)) if part is not None]
        above = _jump(runs[0].union(runs[1]) if len(runs) > 1 else runs[0], len(lower) + len(upper))
        step = F.array(F.struct(F.col("digests").alias("digests"), F.col("slot").alias("slot")))
        proof = leaves.join(above.select("id", "digests", F.col("proof").alias("_proof")), F.col("own") == F.col("id")).select(
            "row", "subroot", F.concat(step, "_proof").alias("proof"))
    return proof.select("row.*", "subroot", F.lit(root["digest"] if root else None).alias("root"), "proof")
