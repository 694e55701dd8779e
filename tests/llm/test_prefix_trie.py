"""The trie of shared beginnings against dictionaries of prefixes. All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from postfold.llm import prefix_trie


def plain_trie(conversations):
    """One tuple per node for {conv_id: [(role, text)]}."""
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv, turns in conversations.items():
        for n in range(len(turns) + 1):
            members[tuple(turns[:n])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()


def rows(conversations):
    return [(conv, at, role, text) for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("prefixes", [5, 60, 500_000])
def test_trie_equals_plain_version(spark, monkeypatch, prefixes):
    """Few different turns make many shared beginnings, which small shards cut in many places."""
    monkeypatch.setattr(prefix_trie, "SHARD_PREFIXES", prefixes)
    rng = random.Random(prefixes)
    some = {conv * 1000 - 5000: [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "go on"])) for _ in range(rng.randrange(7))] for conv in range(300)}
    some |= {conv: [("user", "hello"), ("assistant", "hello")] for conv in range(1, 400) if conv not in some}
    turns = spark.createDataFrame(rows(some), "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in some], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == set(plain_trie(some))


def test_odd_rows(spark):
    turns = [(1, None, None, None, "x"), (1, 2, "user", "b", "x"), (1, 1, "user", "a", "x"), (2, 5, "", "", "x"), (2, 6, "user", "a", "x"), (2, 6, "user", "a", "x"), (None, 1, "user", "a", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, path string")
    got = {tuple(r) for r in prefix_trie.prefix_trie(frame).collect()}
    assert got == set(plain_trie({1: [("", ""), ("user", "a"), ("user", "b")], 2: [("", ""), ("user", "a"), ("user", "a")]}))
    assert prefix_trie.prefix_trie(frame.limit(0)).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie.prefix_trie(frame.limit(0), frame.select("conv_id")).collect()] == [(1, 0, None, 2, 0, 1, 0)]


def test_slots_are_perfect_and_minimal():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    digests[:10, 0] = 3  # the first half alone does not tell these apart
    digests[:10, 1] = np.arange(10)
    nodes = prefix_trie.Nodes(np.concatenate([digests, digests]))
    assert sorted(nodes.slots[:5000].tolist()) == list(range(5000))
    assert (nodes.find(digests) == nodes.slots[:5000]).all()
    assert (nodes.find(digests + np.uint64(1)) == -1).all()


def test_equal_keys_of_different_digests_are_noticed():
    digests = np.array([[1, 2], [3, 0], [1, 2]], np.uint64)  # 1 ^ 2 == 3 ^ 0
    nodes = prefix_trie.Nodes(digests)
    assert nodes.slots[0] == nodes.slots[2] != nodes.slots[1]
