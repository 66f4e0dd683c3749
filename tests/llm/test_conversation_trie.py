"""The prefix trie against one built turn by turn; all chat turns are made up for the tests."""

from __future__ import annotations

import random

import pytest

from logwarden.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]):
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        ends[conv_id] = tuple(turns)
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    nodes = set()
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = {p for p in below if len(p) == len(prefix) + 1}
        leaves = [p for p in below if not any(len(q) > len(p) and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        parent = min(members[prefix[:-1]]) if prefix else None
        nodes.add((min(ids), len(prefix), parent, len(ids), len(children), len(leaves), saved))
    return nodes, {(c, min(members[p]), len(p)) for c, p in ends.items()}


@pytest.mark.parametrize("seed, size", [(1, 1), (2, 3), (3, 10), (4, 40), (5, 1000)])
def test_trie_equals_one_built_turn_by_turn(spark, seed, size):
    random.seed(seed)
    made = {i * 7: [(random.choice("ua"), "x" * random.randrange(3)) for _ in range(random.randrange(6))] for i in range(90)}
    made |= {1000 + i: [("u", "hi"), ("a", "é😀")] for i in range(40)}
    rows = [(c, n, role, text, "extra") for c, turns in made.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in made], "conv_id bigint")
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA), also=ids, conversations_a_task=size)
    expected_nodes, expected_ends = plain_trie(made)
    found = [tuple(r) for r in nodes.collect()]
    assert len(found) == len(expected_nodes) and set(found) == expected_nodes
    assert sorted(map(tuple, ends.collect())) == sorted(expected_ends)


def test_odd_rows(spark):
    rows = [
        (1, None, None, "first", ""), (1, 0, "user", None, ""), (1, 0, "user", None, ""),
        (2, 5, "", "first", ""), (2, 9, "user", "", ""), (None, 1, "user", "lost", ""), (3, 1, "user", "y" * 300_000, ""),
    ]
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    turns = {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first"), ("user", "")], 3: [("user", "y" * 300_000)]}
    expected_nodes, expected_ends = plain_trie(turns)
    assert {tuple(r) for r in nodes.collect()} == expected_nodes
    assert {tuple(r) for r in ends.collect()} == expected_ends


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0
