import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from quarry.llm.prefix_trie import DoubleArray, prefix_nodes, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs long"


def slow_nodes(conversations):
    """{(smallest member, depth): figures} from {conv_id: [(role, text)]}."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
    return {(ids[0], len(node)): (members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves[node], saved[node],
                                  sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, ids in members.items()}


def made_up(seed, n, longest=7, texts="abé"):
    """Made-up chats of few different turns, so that many start alike."""
    r = random.Random(seed)
    return {c: [(r.choice(["user", ""]), r.choice(texts) * r.randrange(3)) for _ in range(r.randrange(longest))] for c in r.sample(range(-50, 5 * n), n)}


def tables(spark, conversations):
    rows = [(c, i or None, role or None, text or None, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def found(nodes):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in nodes.collect()}


def test_double_array_keeps_children_apart():
    r = np.random.default_rng(1)
    trie, paths = DoubleArray(), r.integers(0, 40, (3000, 4))
    states = np.zeros(3000, dtype=np.int64)
    for turns in paths.T:
        trie.add(states, turns)
        states = trie.walk(states, turns)
    assert (states > 0).all() and len(set(states.tolist())) == len({tuple(p) for p in paths.tolist()})
    assert trie.walk(np.array([0, states[0]]), np.array([99, 3])).tolist() == [-1, -1]


def test_same_as_grouping_prefixes(spark):
    conversations = made_up(2, 300) | {9000: [("user", "long")] * 700, 9001: [("user", "long")] * 650, 9002: []}
    assert found(prefix_nodes(*tables(spark, conversations))) == slow_nodes(conversations)


@pytest.mark.parametrize("shard", [3, 60])
def test_shared_prefixes_are_merged(spark, shard):
    conversations = made_up(3, 200, texts="ab")
    expected = {k: v[:5] for k, v in slow_nodes(conversations).items()}
    turns, ids = tables(spark, conversations)
    nodes, same = prefix_trie(turns, ids, shard=shard)
    rows = nodes.collect()
    assert len(rows) == len(expected)
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in rows} == expected
    first = {}
    for c in sorted(conversations):
        first.setdefault(tuple(conversations[c]), c)
    assert {r.conv_id: r.same_as for r in same.collect()} == {c: first[tuple(t)] for c, t in conversations.items()}
    assert {r.ended_by for r in rows} - {None} == set(first.values())


def test_odd_rows(spark):
    turns, _ = tables(spark, {})
    assert prefix_nodes(turns).count() == 0
    assert found(prefix_nodes(*tables(spark, {5: [], 6: []}))) == slow_nodes({5: [], 6: []})
    rows = spark.createDataFrame([(1, 2, "user", "b", 0), (1, 2, "user", "b", 0), (1, None, None, "a", 0), (None, 1, "user", "a", 0)], SCHEMA)
    assert found(prefix_nodes(rows)) == slow_nodes({1: [("", "a"), ("user", "b"), ("user", "b")]})
