"""The prefix trie of conversations against a dictionary of all openings. All turns are made up for the test."""

import collections
import hashlib
import random

import numpy as np
import pytest

from trailscope.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, shard int"


def expected(conversations):
    members, below = collections.defaultdict(list), collections.defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[n] for n in below[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if conversations[c] == node)
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(5)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["", "a", "é é", "long text"]))
    out = {i * 3 - 50: tuple(turn() for _ in range(draw.randrange(5))) for i in range(400)}
    out |= {5000 + i: (("user", "the same"),) * 3 for i in range(6000)}  # many copies
    deep = tuple(turn() for _ in range(700))
    return out | {20000: deep, 20001: deep[:650] + (("user", "other"),), 20002: deep[:1]}


def frame(spark, conversations):
    rows = [(conv, i if i else None, role or None, text or None, "x", 1)
            for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "x", 1))
    return spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("shard_turns", [1, 40, prefix_trie.SHARD])
def test_trie_equals_all_openings(spark, conversations, shard_turns):
    found = prefix_trie.prefix_trie(*frame(spark, conversations), shard_turns=shard_turns)
    assert sorted((tuple(row) for row in found.collect()), key=repr) == expected(conversations)


def test_ties_and_repeated_turns_are_kept(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r.conv_id, r.depth, r.n_convs) for r in found.orderBy("depth").collect()] == [(1, d, 2) for d in range(4)]


def test_no_conversations(spark, conversations):
    assert prefix_trie.prefix_trie(frame(spark, conversations)[0].limit(0)).count() == 0


def test_close_of_every_parenthesis():
    draw = random.Random(2)
    signs, depth = [], 0
    while len(signs) < 5000 or depth:
        up = depth == 0 or (len(signs) < 5000 and draw.random() < 0.52)
        signs.append(1 if up else -1)
        depth += signs[-1]
    stack, close = [], {}
    for i, sign in enumerate(signs):
        if sign == 1:
            stack.append(i)
        else:
            close[stack.pop()] = i
    opens = np.flatnonzero(np.array(signs) == 1)
    assert prefix_trie.find_close(np.cumsum(signs), opens).tolist() == [close[i] for i in opens]
