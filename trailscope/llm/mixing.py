"""Mix sources to target weights on a low-discrepancy schedule.

The mix is a sequence of slots.  Slot ``k`` of ``n`` stands at the point
``k * step mod n``, where ``step / n`` is close to the golden ratio, so that any
stretch of the schedule covers the line evenly.  The line is divided among the
sources by their quotas, and since the points are a permutation of 0..n-1, each
source gets exactly its quota.  The r-th slot of a source takes the r-th of its
blocks of equal numbers of words, cut from its documents in a shuffled order;
after the last block it starts again with the first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import gcd

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailscope.llm import tokens
from trailscope.llm.storage import stored

#: Relative weights of the sources, repeated in the order of their names.
WEIGHTS = (5, 2, 1)
#: Words in a block, unless the mix would then have more than MAX_SLOTS slots.
BLOCK_WORDS = 64
MAX_SLOTS = 1 << 30
#: Rows of a group whose running total is taken in one task, about.
PORTION = 1 << 14


def running_total(df: DataFrame, group: str, order: str, top: int, value: str, name: str, rows: int,
                  ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group with a smaller ``order``.

    ``order`` is a long from 0 to ``top``, spread evenly; ``ties`` order equal ones.  Groups are cut into
    ranges of it of about PORTION rows for ``rows`` in all.  The ranges are
    summed first, so no task sorts a whole group.
    """
    width = top // (rows // PORTION + 1) + 1
    df = df.withColumn("_portion", F.expr(f"{order} div {width}"))
    before = Window.partitionBy(group).orderBy("_portion").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(group, "_portion").agg(F.sum(value).alias("_sum")).select(
        group, "_portion", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_portion").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return df.join(sums, [group, "_portion"]).withColumn(
        name, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("_portion", "_before")


def source_targets(sizes: DataFrame, share: float, repeats: int, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Divide ``share`` times all words among the sources by weight, none above ``repeats`` times its size.

    What a source at its limit leaves over goes to the others by weight.  This is
    one level ``words per weight`` for all sources below their limit: the largest
    that any source can have with all those of smaller limits filled.

    ``sizes`` has ``source`` and ``size``; the result adds ``number`` (place by name,
    null last), ``source_size`` and ``target``.  It has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * repeats)
            .withColumn("filled", F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("sharing", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("total", F.sum("source_size").over(Window.partitionBy())))
    level = (F.col("total") * share - F.col("filled")) / F.col("sharing")
    rows = rows.withColumn("level", F.max(F.when(level <= F.col("limit") / F.col("weight"), level)).over(Window.partitionBy()))
    return rows.select("source", "number", "source_size",
                       F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def schedule(quotas: DataFrame, slots: int) -> DataFrame:
    """(slot, number, rank) of every slot: its source and its place among that source's slots.

    ``quotas`` has ``number``, ``first`` and ``quota``: each source's range of the line.
    """
    step = next(s for s in range(max(1, round(slots * 0.6180339887498949)), slots + 2) if gcd(s, slots) == 1)
    back = pow(step, -1, slots) if slots > 1 else 0
    width = slots // 4096 + 1
    # The line is cut into equal pieces, so that points find their source by an equality join.
    pieces = quotas.where("quota > 0").withColumn(
        "piece", F.explode(F.expr(f"sequence(first div {width}, (first + quota - 1) div {width})")))
    points = quotas.sparkSession.range(slots).select(F.col("id").alias("point"), F.expr(f"id div {width}").alias("piece"))
    drawn = (points.join(pieces, "piece").where("point >= first and point < first + quota")
             .select(F.expr(f"point * {back} % {slots}").alias("slot"), "number", F.lit(1).alias("one")))
    return running_total(drawn, "number", "slot", slots, "one", "rank", slots).select("slot", "number", "rank")


def mix_sources(documents: DataFrame, share: float = 1.5, repeats: int = 2,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix documents into ``share`` times their words, with sources at their target weights.

    ``documents`` needs ``doc_id`` (long, unique), ``text`` and ``source``; other columns
    are ignored.  Words are runs of non-blank characters; a null text has none.
    A null source is a source of its own.

    Returns the documents (``doc_id``, ``size``, ``source_size``, ``target``) and the mix:
    ``slot``, ``place``, ``doc_id``, ``start`` and ``words``, one row for each piece of a document
    in a slot, by the words before it in the slot, its first word in the document and its number of words.  No
    word is taken more than ``repeats`` times.  The result depends on nothing but the rows.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(documents.select("doc_id", "source", words.alias("size")), "document-sizes")
    targets = stored(source_targets(sizes, share, repeats), "source-targets")
    rows, total = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    block = max(block_words, int(total * share) // MAX_SLOTS + 1)
    quota = F.round(F.col("target") / block).cast("long")
    plan = stored(targets.withColumn("quota", quota).withColumn("blocks", F.ceil(F.col("source_size") / block)).withColumn(
        "first", F.sum("quota").over(Window.orderBy("number")) - F.col("quota")), "mix-plan")
    slots = plan.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]

    known = sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).select(
        "doc_id", "size", "source_size", "target", "number", "blocks")
    shuffled = known.where("size > 0").withColumn("order", F.shiftrightunsigned(F.xxhash64("doc_id"), 1))
    placed = running_total(shuffled, "number", "order", (1 << 63) - 1, "size", "at", rows, ("doc_id",))
    pieces = placed.withColumn("block", F.explode(F.expr(f"sequence(at div {block}, (at + size - 1) div {block})"))).select(
        "number", "block", "doc_id", F.greatest(F.lit(0), F.col("at") - F.col("block") * block).alias("place"),
        F.greatest(F.lit(0), F.col("block") * block - F.col("at")).alias("start"),
        (F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block)
         - F.greatest("at", F.col("block") * block)).alias("words"))
    turns = schedule(plan, slots).join(plan.select("number", "blocks"), "number").select(
        "slot", "number", (F.col("rank") % F.col("blocks")).alias("block")) if slots else None
    mix = (pieces.join(turns, ["number", "block"]) if slots else pieces.limit(0).withColumn("slot", F.lit(0).cast("long")))
    return known.select("doc_id", "size", "source_size", "target"), mix.select("slot", "place", "doc_id", "start", "words")


def words_taken(documents: DataFrame) -> DataFrame:
    """Each document's size, its source's size and target, and how many of its words the mix takes, repeats counted."""
    sizes, mix = mix_sources(documents)
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def mixed_texts(documents: DataFrame) -> DataFrame:
    """The mix as text, in the order of its schedule: one row for each piece of a document in a slot.

    A row has the columns of its document, with ``text`` cut to the piece and ``n_chars``, if there is
    such a column, brought up to date, and ``slot``, ``place``, ``start`` and ``words`` as in ``mix_sources``;
    columns of these four names are replaced.
    Text that the mix leaves out is in no row, text that it repeats in several.  Documents
    without a ``doc_id`` take part; they are told apart by their other columns.
    """
    documents = documents.drop("slot", "place", "start", "words")
    key = F.coalesce("doc_id", F.xxhash64(*documents.columns))
    _, mix = mix_sources(documents.withColumn("doc_id", key))
    # A document's pieces are few against its words.
    pieces = mix.groupBy(F.col("doc_id").alias("_key")).agg(F.collect_list(F.struct("slot", "place", "start", "words")).alias("_pieces"))
    # Equal rows without a doc_id share their pieces, so one of them stands for all.
    texts = documents.where("doc_id is not null").union(documents.where("doc_id is null").dropDuplicates()).withColumn("_key", key)
    schema = StructType([*documents.schema.fields])
    for name in ("slot", "place", "start", "words"):
        schema = schema.add(name, "long")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.blocks(batches, "text"):
            words, found = tokens.split(batch.column("text"), tokens.BLANK), batch.column("_pieces")
            row, piece = pc.list_parent_indices(found), pc.list_flatten(found)
            columns = {name: pc.struct_field(piece, name) for name in ("slot", "place", "start", "words")}
            first = words.first()[row.to_numpy()] + columns["start"].to_numpy()
            ends = words.end[first + columns["words"].to_numpy() - 1]
            text = pa.array([words.raw[a:b].tobytes() for a, b in zip(words.start[first], ends)], pa.binary()).cast(pa.string())
            columns["text"] = text
            if "n_chars" in schema.names and schema["n_chars"].dataType.typeName() == "long":
                columns["n_chars"] = pc.utf8_length(text).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [columns[name] if name in columns else batch.column(name).take(row) for name in schema.names], schema.names)

    return texts.join(pieces, "_key").select(*documents.columns, "_pieces").mapInArrow(cut, schema).orderBy("slot", "place")
