"""Prefix trie of conversations: which openings they share, and what sharing them saves.

Each distinct sequence of first turns is a node.  Conversations are sorted by the
digests of their turns, so that a subtree is a range of them, and cut into shards:

1. Equal conversations are merged into one sequence.
2. A shard is a stretch of sorted sequences.  Its trie is written as balanced
   parentheses; the close of a node delimits its subtree, so counts of leaf pairs
   and running totals between the two give its figures.  The close is found with a
   tree over the lowest excess of each block.
3. Only nodes on the path to a shard's first or last sequence can go on in another
   shard.  These spines, two for each shard, are merged in one more trie, which
   also tells the shards what the parents of their other nodes are.

A shard has up to SHARD turns, however many rows a task reads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.llm.storage import stored

#: Turns of distinct conversations in a shard, about; a longer conversation is a shard of its own.
SHARD = 1 << 18
#: Conversations whose ids are joined to one text before they are hashed.
IDS = 4096
#: Parentheses in a block.
BLOCK = 64
NO_ID = np.iinfo(np.int64).max
NOTHING = hashlib.sha256().hexdigest()



def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The matching close of each open parenthesis: the next place with a lower excess.

    ``excess`` is the number of open minus closed parentheses up to each place.
    """
    blocks = -(-len(excess) // BLOCK)
    leaves = 1 << max(0, blocks - 1).bit_length()
    low = np.full(2 * leaves, np.iinfo(np.int64).max)
    padded = np.append(excess, np.full(blocks * BLOCK - len(excess), np.iinfo(np.int64).max))
    low[leaves:leaves + blocks] = padded.reshape(blocks, BLOCK).min(axis=1)
    for start in (1 << k for k in reversed(range(leaves.bit_length() - 1))):
        low[start:2 * start] = np.minimum(low[2 * start:4 * start:2], low[2 * start + 1:4 * start:2])
    target, at, found = excess[opens] - 1, opens + 1, np.full(len(opens), -1)

    def scan(some: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Step through one block; returns those that ran to its end."""
        while len(some):
            here = at[some]
            over = here >= end[some]
            hit = ~over & (padded[np.minimum(here, len(padded) - 1)] <= target[some])
            found[some[hit]] = here[hit]
            at[some] += 1
            if over.any():
                left.append(some[over])
            some = some[~over & ~hit]
        return np.concatenate(left) if left else some

    left: list[np.ndarray] = []
    some = scan(np.arange(len(opens)), (opens // BLOCK + 1) * BLOCK)
    if len(some):
        node, goal, climbing = opens[some] // BLOCK + leaves, target[some], np.ones(len(some), bool)
        while climbing.any():  # up to the first right neighbour that goes low enough
            beside = climbing & (node % 2 == 0)
            beside[beside] = low[node[beside] + 1] <= goal[beside]
            node = np.where(beside, node + 1, np.where(climbing, node // 2, node))
            climbing &= ~beside
        while (inner := node < leaves).any():
            node = np.where(inner, np.where(low[np.minimum(2 * node, 2 * leaves - 1)] <= goal, 2 * node, 2 * node + 1), node)
        at[some], left = (node - leaves) * BLOCK, []
        scan(some, at + BLOCK)
    return found


def range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first..last]`` for each pair, from minima over doubling widths."""
    out, span = np.empty(len(first), values.dtype), last - first + 1
    width, level = 1, values
    while width <= len(values):
        now = np.flatnonzero((span >= width) & (span < 2 * width))
        out[now] = np.minimum(level[first[now]], level[last[now] - width + 1])
        level = np.minimum(level[:-width], level[width:]) if len(level) > width else level[:0]
        width *= 2
    return out


def count_up(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Trie:
    """The trie of sorted sequences; node 0 is the root, and nodes stand in the order of their opening parentheses.

    ``paths`` are the sequences, as a digest of 16 bytes for each turn.  A sequence may repeat.
    """

    def __init__(self, paths: list[bytes]):
        length = np.array([len(path) // 16 for path in paths])
        turns, start = np.frombuffer(b"".join(paths), "V16"), np.cumsum(length) - length
        shared = np.zeros(len(paths), np.int64)  # turns in common with the sequence before
        shared[1:] = np.minimum(length[1:], length[:-1])
        row, step = np.repeat(np.arange(len(paths)), shared), count_up(shared)
        apart = turns[start[row] + step] != turns[start[row - 1] + step]
        np.minimum.at(shared, row[apart], step[apart])
        fresh = length - shared
        fresh[0] += 1  # the root
        # Close what a sequence doesn't share with the one before, then open what it adds.
        closed = np.append(0, length[:-1] - shared[1:])
        signs = np.repeat(np.tile([-1, 1], len(paths)), np.stack([closed, fresh], axis=1).ravel())
        signs = np.append(signs, np.full(length[-1] + 1, -1))
        opens = np.flatnonzero(signs == 1)
        self.row = np.repeat(np.arange(len(paths)), fresh)
        self.depth = np.cumsum(signs)[opens] - 1
        self.turn = start[self.row] + self.depth - 1  # place of a node's last turn in all paths joined
        self.end = np.cumsum(fresh) - 1  # node at which each sequence ends
        self.leaf = signs[opens + 1] == -1
        self.last = np.cumsum(signs == 1)[find_close(np.cumsum(signs), opens)] - 1  # last node of each subtree
        number = np.arange(len(opens))
        order = np.argsort(self.depth, kind="stable")
        above = np.searchsorted(self.depth[order] * len(opens) + order, (self.depth - 1) * len(opens) + number) - 1
        self.parent = np.where(number > 0, order[above], -1)  # the nearest node before it that is one turn shorter
        self.length = length

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node's subtree."""
        running = np.append(0, np.cumsum(values))
        return running[self.last + 1] - running[:-1]

    def least(self, values: np.ndarray) -> np.ndarray:
        """The least of ``values`` in each node's subtree."""
        return range_minimum(values, np.arange(len(values)), self.last)

    def ways(self, rows: np.ndarray) -> np.ndarray:
        """The nodes along each of the sequences ``rows``, from the root, one sequence after another."""
        length = self.length[rows] + 1
        way, at, place = np.empty(length.sum(), np.int64), self.end[rows], np.cumsum(length) - 1
        while len(at):
            way[place] = at
            on = at > 0
            at, place = self.parent[at[on]], place[on] - 1
        return way


def _batch(columns: dict[str, object], rows: int) -> pa.RecordBatch:
    """A batch of the shards' output, null in all columns that are not given."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in OUTPUT], schema=OUTPUT)


NUMBERS = pa.list_(pa.int64())
OUTPUT = pa.schema([
    ("shard", pa.int64()), ("side", pa.int64()),  # of a spine; of a node: the spine that its parent is on, if any
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    # Figures along a spine, from the root: of each node, without those below it on a spine.
    ("path", pa.binary()), ("chars", NUMBERS), ("members", NUMBERS), ("first", NUMBERS), ("children", NUMBERS),
    ("leaves", NUMBERS), ("saved", NUMBERS), ("ends", pa.list_(pa.string())),
    ("ids", NUMBERS)])  # smallest conversation of each node of a merged spine
SCHEMA = ", ".join(f"{f.name} {({pa.int64(): 'long', pa.string(): 'string', pa.binary(): 'binary', NUMBERS: 'array<long>'}).get(f.type, 'array<string>')}"
                   for f in OUTPUT)


def _figures(trie: Trie, members: np.ndarray, first: np.ndarray, chars: np.ndarray, leaf: np.ndarray,
             leaves: np.ndarray | int = 0, saved: np.ndarray | int = 0) -> dict[str, np.ndarray]:
    """Figures of all nodes: members, smallest of them, leaves and savings of the subtree, and the node's own saving."""
    convs = trie.total(members)
    own = (convs - 1) * chars
    return {"n_convs": convs, "conv_id": trie.least(first), "n_leaves": trie.total(leaf + leaves),
            "saved_tokens": trie.total(own + saved), "own": own}


def encode_shard(shard: int, paths: list[bytes], chars: list[np.ndarray], members: list[int], first: list[int],
                 ends: list[str]) -> Iterator[pa.RecordBatch]:
    """The finished nodes of a shard of distinct sorted sequences, and its two spines."""
    trie, count = Trie(paths), len(paths)
    nodes = len(trie.depth)
    all_members, all_first = np.zeros(nodes, np.int64), np.full(nodes, NO_ID)
    all_members[trie.end], all_first[trie.end] = members, first
    all_ends = np.full(nodes, NOTHING, object)
    all_ends[trie.end] = ends
    size = np.where(trie.depth > 0, np.append(np.concatenate(chars), 0)[trie.turn], 0)
    found = _figures(trie, all_members, all_first, size, trie.leaf)

    way = trie.ways(np.array([0, count - 1]))
    cut = trie.length[0] + 1
    spine = np.zeros(nodes, bool)
    spine[way] = True
    side = np.zeros(nodes, np.int64)
    side[np.setdiff1d(way[cut:], way[:cut])] = 1
    done = np.flatnonzero(~spine)
    parent = trie.parent[done]
    open_parent = spine[parent]
    yield _batch({
        "shard": np.full(len(done), shard), "side": pa.array(side[parent], mask=~open_parent),
        "conv_id": found["conv_id"][done], "depth": trie.depth[done],
        "parent_conv_id": pa.array(found["conv_id"][parent], mask=open_parent), "n_convs": found["n_convs"][done],
        "n_children": np.bincount(trie.parent[1:], minlength=nodes)[done], "n_leaves": found["n_leaves"][done],
        "saved_tokens": found["saved_tokens"][done], "ends_sha256": all_ends[done]}, len(done))

    # Each node's figures count for the nearest spine node at or above it.
    near = np.where(spine, np.arange(nodes), trie.parent)
    while (near != near[near]).any():
        near = near[near]

    def gathered(values: np.ndarray) -> np.ndarray:
        total = np.zeros(nodes, np.int64)
        np.add.at(total, near, values)
        return total

    least = np.full(nodes, NO_ID)
    np.minimum.at(least, near, all_first)
    sums = {"members": gathered(all_members), "first": least, "children": np.bincount(parent[open_parent], minlength=nodes),
            "leaves": gathered(np.where(spine, 0, trie.leaf)), "saved": gathered(np.where(spine, 0, found["own"])),
            "chars": size, "ends": all_ends}
    empty = {"first": NO_ID, "ends": NOTHING}
    for number, (row, part) in enumerate(((0, way[:cut]), (count - 1, way[cut:]))):
        if number == 0 or count > 1:
            # What the spines have in common counts on the first.
            columns = {name: [np.where(side[part] == number, values[part], empty.get(name, 0)) if name != "chars" else values[part]]
                       for name, values in sums.items()}
            yield _batch({"shard": [shard], "side": [number], "path": [paths[row]]} | columns, 1)


def merge_spines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on all spines, and for each spine the smallest conversation of each of its nodes."""
    table = pa.Table.from_batches(batches)
    if not table.num_rows:
        return
    trie = Trie(table["path"].to_pylist())
    way, nodes = trie.ways(np.arange(table.num_rows)), len(trie.depth)

    def gathered(name: str, add: np.ufunc = np.add, start: int = 0) -> np.ndarray:
        out = np.full(nodes, start, np.int64)
        add.at(out, way, np.concatenate([part.flatten().to_numpy() for part in table[name].chunks]))
        return out

    children = gathered("children") + np.bincount(trie.parent[1:], minlength=nodes)
    found = _figures(trie, gathered("members"), gathered("first", np.minimum, NO_ID), gathered("chars", np.maximum),
                     children == 0, gathered("leaves"), gathered("saved"))
    ends = np.full(nodes, NOTHING, object)
    given = np.concatenate([part.flatten().to_numpy(zero_copy_only=False) for part in table["ends"].chunks])
    ends[way[given != NOTHING]] = given[given != NOTHING]
    ids = found["conv_id"]
    yield _batch({"conv_id": ids, "depth": trie.depth, "parent_conv_id": pa.array(ids[trie.parent], mask=trie.parent < 0),
                  "n_convs": found["n_convs"], "n_children": children, "n_leaves": found["n_leaves"],
                  "saved_tokens": found["saved_tokens"], "ends_sha256": ends}, nodes)
    offsets = np.append(0, np.cumsum(trie.length + 1)).astype(np.int32)
    yield _batch({"shard": table["shard"].combine_chunks(), "side": table["side"].combine_chunks(),
                  "ids": pa.ListArray.from_arrays(offsets, pa.array(ids[way]))}, table.num_rows)


def _shards(shard_turns: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, turns, rows, ids = TaskContext.get().partitionId() << 32, 0, [], hashlib.sha256()
        for batch in batches:
            for path, chars, members, first, text in zip(*(batch.column(c).to_pylist() for c in ("path", "chars", "members", "first", "ids"))):
                if rows and rows[-1][0] == path:  # more copies of the same conversation
                    _, _, before, least, _ = rows[-1]
                    members, first, text = members + before, min(first, least), "," + text
                    rows.pop()
                else:
                    ids = hashlib.sha256()
                    if turns >= shard_turns:
                        yield from encode_shard(shard, *map(list, zip(*rows)))
                        shard, turns, rows = shard + 1, 0, []
                    turns += len(chars) + 1
                ids.update(text.encode())
                rows.append((path, np.array(chars, np.int64), members, first, ids.hexdigest()))
        if rows:
            yield from encode_shard(shard, *map(list, zip(*rows)))

    return run


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (the root) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns follow by
    number, null first, then by a digest of role and text; a null role or text counts as empty, and a turn
    that occurs twice is two turns.  ``conversations`` names, by ``conv_id``, further conversations, which may
    have no turns.  Turns without a ``conv_id`` belong to no conversation.  A conversation's turns are put
    in order in one task, at about 30 bytes each.

    Returns ``conv_id`` (smallest of the conversations that start so), ``depth`` (turns), ``parent_conv_id``
    (``conv_id`` of the sequence without its last turn; null for the root), ``n_convs``,
    ``n_children`` (sequences one turn longer), ``n_leaves`` (ends without a continuation at or below the
    node), ``saved_tokens`` (characters that are stored once instead of once a conversation, at or
    below it) and ``ends_sha256`` (of the ascending ids, joined by commas, of the conversations that end here).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    marks = turns.where("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("digest"), F.char_length(text).cast("long").alias("chars")).alias("mark"))
    if conversations is not None:
        marks = marks.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    ordered = marks.groupBy("conv_id").agg(F.sort_array(F.collect_list("mark")).alias("marks")).select(
        "conv_id", F.unhex(F.array_join("marks.digest", "")).alias("path"), F.col("marks.chars").alias("chars"))
    same = stored(ordered.groupBy("path", F.floor(F.col("conv_id") / IDS).alias("block")).agg(
        F.any_value("chars").alias("chars"), F.count("*").alias("members"), F.min("conv_id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")), "conversations")
    parts = stored(same.repartitionByRange("path").sortWithinPartitions("path", "block").mapInArrow(_shards(shard_turns), SCHEMA), "trie-shards")
    merged = stored(parts.where("path is not null").repartition(1).sortWithinPartitions("path").mapInArrow(merge_spines, SCHEMA), "trie-spines")
    columns = ("depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    known = merged.where("ids is not null").select("shard", "side", F.col("ids").alias("above"))
    finished = parts.where("path is null").drop("ids").join(known, ["shard", "side"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", F.get("above", F.col("depth") - 1)))
    return finished.select("conv_id", *columns).union(merged.where("ids is null").select("conv_id", *columns))
