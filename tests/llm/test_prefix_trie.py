"""The trie of shared conversation openings against brute force. All turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from panelwash.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, leaves string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Nodes by going through every prefix of every conversation."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved,
                  sha256(ends.encode()).hexdigest()))
    return rows


def trie(spark, conversations, everyone=None, **sizes):
    rows = [(c, i * 3, role, text, 7, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = everyone and spark.createDataFrame([(c,) for c in everyone], "conv_id bigint")
    got = prefix_trie.prefix_trie(prefix_trie.number_turns(spark.createDataFrame(rows, SCHEMA)), ids, **sizes)
    return [tuple(row) for row in got.collect()]


def some_conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(8)
    said = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "user"), ("user", "é\n"), ("us", "erhi")]
    talks = {c: [rng.choice(said[:rng.randint(1, 6)]) for _ in range(rng.randint(1, 7))] for c in range(5, 150)}
    talks[-3] = talks[60]
    talks[200] = [said[0]] * 40
    talks[201] = [said[0]] * 45
    return talks


@pytest.mark.parametrize("sizes", [{}, {"stretch_turns": 3, "shard_turns": 20}])
def test_trie_equals_brute_force(spark, sizes):
    """Also when conversations are cut into stretches over many shards."""
    talks = some_conversations()
    got = trie(spark, talks, **sizes)
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(talks)


def test_conversations_without_turns_end_at_the_root(spark):
    got = trie(spark, {1: [("user", "a")]}, [1, 2, 0])
    assert set(got) == plain_trie({0: [], 1: [("user", "a")], 2: []})


def test_nulls_repeated_turns_and_empty_tables(spark):
    rows = [(1, None, None, None, 0, ""), (1, 2, "b", "x", 0, ""), (1, 2, "b", "x", 0, ""), (None, 1, "b", "x", 0, "")]
    conversations = spark.createDataFrame(rows, SCHEMA)
    got = prefix_trie.prefix_trie(prefix_trie.number_turns(conversations)).collect()
    assert {tuple(r) for r in got} == plain_trie({1: [("", ""), ("b", "x"), ("b", "x")]})
    assert prefix_trie.prefix_trie(prefix_trie.number_turns(conversations.limit(0))).count() == 0


def test_slots_are_a_minimal_perfect_hash():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-5, 5, 4000), rng.integers(-200, 200, 4000)
    nodes = prefix_trie.NodeSlots(a, b)
    slots = dict(zip(zip(a.tolist(), b.tolist()), nodes.find(a, b).tolist()))
    assert sorted(slots.values()) == list(range(len(slots))) and nodes.size == len(slots)
    assert (nodes.find(a + 100, b) == -1).all()
