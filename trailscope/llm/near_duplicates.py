"""Near-duplicate join of documents on the Jaccard similarity of their word n-grams.

The join is a product of the sparse matrix of documents by n-grams with its own
transpose, computed in blocks:

1. Documents with equal n-gram sets become one class.
2. The columns (n-grams) are ordered from rare to common.  The size of a set bounds
   how many of its n-grams a set that is similar enough may lack, so two such sets share
   one of the first columns of both: as many as that bound, and one more.
   Only classes that share one of those can be linked.  All other products are
   never formed, and no link is lost.  For high similarities, columns are dealt into more
   blocks than similar sets may differ in, and whole blocks take the place of those columns.
3. Classes that share such a column meet at the smallest class among them, the
   hub.  Profiles (how many n-grams a set has in each of 256 cells) bound how similar two sets
   can be, so members that can't be similar to the hub nor to another member leave here.
   The texts of the others are compared with the hub once, which gives their difference from it.
4. Around a hub, the overlaps of the remaining pairs are summed over blocks of
   columns of these differences.  Pairs below the bound that their sizes give
   are dropped; of the others a spanning forest is kept, not every pair.
5. The connected components of those links group the documents.

The members of a hot hub are cut into parts, and each pair of parts is a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import exp, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.llm import tokens
from trailscope.llm.components import connected_components
from trailscope.llm.storage import Workspace, stored

#: Members of a hub in one part.
MEMBERS = 2048
#: Columns of the differences that are multiplied at a time.
COLUMNS = 2048
#: N-grams are counted in 2^21 cells, by their first bits, and the cells are summed in slices.
CELL_SHIFT = np.uint64(64 - 21)
SLICES = 16
#: Up to so many members, their list is sent to the documents; a longer one meets them in a shuffle of all texts.
LISTED = 2_000_000
#: From this similarity on, sets meet on whole blocks of columns: a block holds eight n-grams or so at 90 percent, but four at 80.
BLOCKS_FROM = 85


def size_classes(percent: int) -> np.ndarray:
    """Largest set size of each size class; similar sets lie in one class or in two adjacent ones."""
    ends, start = [], 1
    while start < 1 << 40:
        ends.append(start * 100 // percent)
        start = ends[-1] + 1
    return np.array(ends, np.int64)


def column_blocks(end: int, percent: int) -> tuple[int, int]:
    """(blocks, sure): into how many blocks the columns are cut for sets of up to ``end``, and how many similar sets agree on.

    Two similar sets agree on every block in which they don't differ.  If some of those hold none of their n-grams,
    that tells nothing about them, so there are more blocks that they agree on than sets of this
    class are likely to leave empty.
    """
    differ = 2 * end * (100 - percent) // (100 + percent)
    load = end * percent / 100  # the smallest sets of this class
    for sure in range(1, differ // 4 + 2):  # small sets would only leave more blocks empty
        empty = (differ + sure) * exp(-load / (differ + sure))
        if sure >= empty + 4 * sqrt(empty):
            break
    return differ + sure, sure


def block_keys(grams: np.ndarray, percent: int, ends: np.ndarray, blocks: dict[int, tuple[int, int]]) -> np.ndarray:
    """A key for each block of columns of one set, in its own size class and, near its end, the next.

    ``ends`` are the size classes, ``blocks`` keeps their ``column_blocks``.  Empty blocks have a key only in a set that
    leaves as many empty as similar sets surely agree on: such sets may agree on nothing else.
    """
    size = len(grams)
    own = int(np.searchsorted(ends, size))
    mixed, keys = tokens.mix(grams), []
    for end in map(int, ends[own:own + 1 + (size * 100 // percent > ends[own])]):
        if end not in blocks:
            blocks[end] = column_blocks(end, percent)
        count, sure = blocks[end]
        total, column = np.zeros(count, np.uint64), grams % np.uint64(count)
        np.add.at(total, column, mixed)
        key = tokens.mix(total + tokens.mix(np.arange(count, dtype=np.uint64) + (np.uint64(end) << np.uint64(20))))
        filled = np.bincount(column.astype(np.int64), minlength=count) > 0
        keys.append(key[filled] if count - filled.sum() < sure else key)
    return np.concatenate(keys)


def first_columns(grams: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The rarest n-grams of one set, one more than a similar set may lack; ``common`` as ``commonness`` gives it."""
    most = len(grams) - -(-len(grams) * percent // 100) + 1
    rank = common[grams >> CELL_SHIFT].astype(np.uint64) << np.uint64(56) | grams >> np.uint64(8)
    return grams[np.argsort(rank, kind="stable")[:most]]


def _gram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    words = tokens.split(texts, tokens.BLANK)
    row, gram = tokens.ngrams(words, n)
    edge = np.searchsorted(row, np.arange(words.texts + 1))
    for a, b in zip(edge, edge[1:]):
        yield np.unique(gram[a:b])


def profile(grams: np.ndarray) -> bytes:
    """How many n-grams of one set lie in each of 256 cells, up to 255."""
    return np.minimum(np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(np.uint8).tobytes()


def may_link(size: np.ndarray, cells: np.ndarray, sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can be similar enough: they differ in as many n-grams at least as the counts of their profiles do."""
    apart = np.abs(cells.astype(np.int16) - others).sum(axis=-1, dtype=np.int64)
    both = size + sizes
    return 100 * (both - apart) >= percent * (both + apart)


def _cells(profiles: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(profiles), np.uint8).reshape(len(profiles), 256)


def possible_partners(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The members of a hub (hub, member, size, profile) that may link to another of its members."""
    group = group.drop_duplicates("member")
    size, cells = group["size"].to_numpy(), _cells(group["profile"])
    found = np.zeros(len(group), bool)
    for i in range(len(group) - 1):
        near = may_link(size[i], cells[i], size[i + 1:], cells[i + 1:], percent)
        found[i] |= near.any()
        found[i + 1:] |= near
    return group.loc[found, ["hub", "member"]]


def _in_parts(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Deal the members of each hub into its ``parts``, and each pair of parts (``low``, ``high``) to a group of its own."""
    return (members.join(hubs.select("hub", "parts"), "hub").withColumn("part", F.pmod(F.xxhash64("member"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))


def _similar_profiles(pairs: DataFrame, sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Those of ``pairs`` whose member may link to its hub or, if it is ``crowded``, to another member; only these stay crowded."""
    involved = pairs.select(F.col("hub").alias("set_hash")).union(pairs.select("member")).distinct()
    shapes = work.stored(sets.join(involved, "set_hash").groupBy("set_hash").agg(
        F.first("n_shingles").alias("size"), F.first("profile").alias("profile")), "profiles")
    members = pairs.join(shapes.withColumnRenamed("set_hash", "member"), "member")

    def near_hub(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = may_link(batch["size"].to_numpy(), _cells(batch["profile"]), batch["hub_size"].to_numpy(), _cells(batch["hub_profile"]), percent)
                yield batch[["hub", "member"]].assign(near=near)

    near = members.join(shapes.select(F.col("set_hash").alias("hub"), F.col("size").alias("hub_size"), F.col("profile").alias("hub_profile")), "hub").mapInPandas(
        near_hub, "hub long, member long, near boolean")
    crowded = members.where("crowded")
    hubs = crowded.groupBy("hub").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("parts"))
    partners = _in_parts(crowded, hubs).select("hub", "member", "size", "profile", "low", "high").groupBy("hub", "low", "high").applyInPandas(
        lambda group: possible_partners(group, percent), "hub long, member long").distinct().withColumn("crowded", F.lit(True))
    return near.join(partners, ["hub", "member"], "left").where("near or crowded").select(
        "hub", "member", F.coalesce("crowded", F.lit(False)).alias("crowded"))


def commonness(documents: DataFrame, n: int) -> np.ndarray:
    """How common the n-grams of each cell are in all texts: the number of binary digits of their count.

    This only orders the columns, so n-grams that share a cell do no harm.  Its size is fixed.
    """
    cells = 1 << 64 - int(CELL_SHIFT)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for part in tokens.blocks([batch], "text", 1 << 22):
                total += np.bincount((tokens.ngrams(tokens.split(part.column("text"), tokens.BLANK), n)[1] >> CELL_SHIFT).astype(np.int64), minlength=cells)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SLICES), pa.int32()), pa.array([tokens.packed(part) for part in np.split(total, SLICES)], pa.binary())], ["slice", "counts"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(column.to_pylist() for column in batch.columns)):
                totals[part] = totals.get(part, 0) + tokens.unpacked(counts, cells // SLICES, np.int64)
        for part, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.frexp(total)[1].astype(np.uint8).tobytes()], pa.binary())],
                                             ["slice", "digits"])

    digits = np.zeros((SLICES, cells // SLICES), np.uint8)
    for row in (documents.select("text").mapInArrow(count, "slice int, counts binary").repartition(SLICES, "slice")
                .mapInArrow(add, "slice int, digits binary").collect()):
        digits[row.slice] = np.frombuffer(row.digits, np.uint8)
    return digits.ravel()


def document_sets(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash, profile, columns) of each document; ``set_hash`` is null for an empty set."""

    ends = size_classes(percent)
    blocks: dict[int, tuple[int, int]] = {}
    common = None if percent >= BLOCKS_FROM else documents.sparkSession.sparkContext.broadcast(commonness(documents, n))

    def columns(grams: np.ndarray) -> np.ndarray:
        return first_columns(grams, percent, common.value) if common else block_keys(grams, percent, ends, blocks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.blocks(batches, "text"):
            sizes, hashes, profiles, keys = [], [], [], []
            for grams in _gram_sets(batch.column("text"), n):
                sizes.append(len(grams))
                with np.errstate(over="ignore"):
                    total = tokens.mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64, keepdims=True)
                hashes.append(int(tokens.mix(total).view(np.int64)[0]) if len(grams) else None)
                profiles.append(profile(grams))
                keys.append(columns(grams) if len(grams) else grams)
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()), pa.array(profiles, pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys).view(np.int64)))],
                ["doc_id", "n_shingles", "set_hash", "profile", "columns"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_hash long, profile binary, columns array<long>")


def _differences(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Compare each class with its hub: whether they link, its size and, if it is ``crowded``, the n-grams in only one of them.

    ``texts`` has ``hub``, ``member``, ``crowded`` and ``text``, and in each partition a hub's own row comes before its members.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, grams = None, np.zeros(0, np.uint64)
        for batch in tokens.blocks(batches, "text"):
            rows: list[tuple] = []
            columns = (batch.column(c).to_pylist() for c in ("hub", "member", "crowded"))
            for hub, member, crowded, mine in zip(*columns, _gram_sets(batch.column("text"), n)):
                if hub == member:
                    at, grams = hub, mine
                elif hub == at:
                    apart = np.setxor1d(mine, grams, assume_unique=True)
                    both = len(mine) + len(grams)
                    rows.append((hub, member, len(mine), apart.view(np.int64) if crowded else None, 100 * (both - len(apart)) >= percent * (both + len(apart))))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.bool_()))],
                    ["hub", "member", "size", "only", "linked"])

    return texts.mapInArrow(run, "hub long, member long, size long, only array<long>, linked boolean")


def links_around_hub(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """A spanning forest of the links between members of a hub that the links to the hub don't tie already.

    ``group`` has member, size, only and linked.  Members linked to the hub are
    tied to each other, so only pairs with a member that is not are multiplied.
    """
    group = group.drop_duplicates("member")
    size, member = group["size"].to_numpy(), group["member"].to_numpy()
    loose = np.flatnonzero(~group["linked"].to_numpy(bool))
    apart = group["only"].map(len).to_numpy()
    row = np.repeat(np.arange(len(group)), apart)
    column = np.concatenate([*group["only"], np.zeros(0, np.int64)])
    _, column, count = np.unique(column, return_inverse=True, return_counts=True)
    shared = count > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(loose), len(group)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((len(group), min(COLUMNS, int(shared.sum()) - first)), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        overlap += part[loose] @ part.T
    both = size[loose][:, None] + size
    differ = apart[loose][:, None] + apart - 2 * overlap.astype(np.int64)
    links = 100 * (both - differ) >= percent * (both + differ)
    links[np.arange(len(loose)), loose] = False
    root = np.where(group["linked"], -1, np.arange(len(group)))  # -1: tied through the hub

    def find(i: int) -> int:
        while i >= 0 and root[i] != i:
            i = root[i]
        return i

    kept = []
    for i, partners in zip(loose, links):
        for j in np.flatnonzero(partners):
            a, b = find(i), find(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                kept.append((member[i], member[j]))
    return pd.DataFrame(kept, columns=["a", "b"], dtype="int64")


def near_duplicates(documents: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose sets of distinct ``n``-word runs have a Jaccard similarity of ``percent`` or more.

    ``documents`` needs ``doc_id`` (long, unique) and ``text``; other columns are
    ignored.  Words are runs of non-blank bytes after lower-casing A-Z.  A text
    of fewer than ``n`` words has its whole sequence as its only element; a null
    text or one without words has an empty set and is linked with nothing.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest doc_id that links lead to, itself included).  Rows
    that repeat a doc_id with the same text are returned as often as they occur.
    """
    work = Workspace(documents.sparkSession, "near-duplicates")
    sets = work.stored(document_sets(documents, n, percent), "gram-sets")
    # Dealt by key once, for both the search of each key's hub and the way back to its members.
    keys = sets.select("set_hash", F.explode("columns").alias("key")).where("set_hash is not null and key is not null").repartition("key")
    met = keys.groupBy("key").agg(F.min("set_hash").alias("hub"), F.max("set_hash").alias("last")).where("hub <> last").select("key", "hub")
    shared = work.stored(keys.join(met, "key").where("set_hash <> hub").select("key", "hub", F.col("set_hash").alias("member")).distinct(), "shared-columns")
    # Members of a hub are compared with each other only if they share a column themselves.
    several = shared.groupBy("key").agg(F.min("member").alias("low"), F.max("member").alias("high")).where("low <> high").select(
        "key", F.lit(True).alias("crowded"))
    met_pairs = work.stored(shared.join(several, "key", "left").groupBy("hub", "member").agg(
        F.coalesce(F.max("crowded"), F.lit(False)).alias("crowded")), "candidate-pairs")
    pairs = work.stored(_similar_profiles(met_pairs, sets, percent, work), "similar-profiles")
    classes = sets.where("set_hash is not null").groupBy("set_hash").agg(F.min("doc_id").alias("doc_id"))
    # Each text goes once to each of its hubs; a hub's own text goes to every part of its members.
    parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("parts"))
    roles = pairs.join(parts, "hub").select("hub", "member", "crowded", F.pmod(F.xxhash64("member"), "parts").cast("int").alias("part")).union(
        parts.select("hub", F.col("hub").alias("member"), F.lit(False), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    wanted = work.stored(roles.join(classes.withColumnRenamed("set_hash", "member"), "member"), "members")
    compared = work.stored(_differences(
        documents.select("doc_id", "text").join(F.broadcast(wanted) if wanted.count() <= LISTED else wanted, "doc_id").repartition("hub", "part")
        .sortWithinPartitions("hub", "part", F.col("member") != F.col("hub")).select("hub", "member", "crowded", "text"), n, percent), "differences")
    around = compared.where("only is not null")
    crowd = (around.groupBy("hub").agg(F.count("*").alias("members"), F.min("linked").alias("all_linked"))
             .where("members > 1 and not all_linked")
             .select("hub", F.ceil(F.col("members") / MEMBERS).cast("int").alias("parts")))
    tasks = _in_parts(around, crowd)
    nearby = tasks.groupBy("hub", "low", "high").applyInPandas(
        lambda group: links_around_hub(group, percent), "a long, b long")
    links = compared.where("linked").select(F.col("member").alias("a"), F.col("hub").alias("b")).union(nearby)
    grouped = connected_components(links, work.stored)
    named = classes.join(grouped, F.col("set_hash") == F.col("node"), "left").select(
        "set_hash", "doc_id", F.coalesce("component", "set_hash").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = named.join(smallest, "component").select("set_hash", "component_id")
    groups = stored(sets.select("doc_id", "n_shingles", "set_hash").join(of_class, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "groups")
    work.remove()
    return groups
