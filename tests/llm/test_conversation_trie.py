"""The trie against one built in plain Python, on conversations made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from fieldwork.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, place string"


def expected_nodes(rows: list[tuple]) -> set[tuple]:
    turns = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        turns[conversation].append((-1 if turn is None else turn, role or "", text or ""))
    whole = {key: [turn[1:] for turn in sorted(found)] for key, found in turns.items() if key is not None}
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for key in sorted(whole):
        for depth in range(len(whole[key]) + 1):
            members[tuple(whole[key][:depth])].append(key)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(found) - 1) * (len(node[-1][1].encode()) if node else 0)
    ends = {node: ",".join(str(key) for key in found if len(whole[key]) == len(node)) for node, found in members.items()}
    return {(found[0], len(node), members[node[:-1]][0] if node else None, len(found), children.get(node, 0),
             leaves[node], saved[node], hashlib.sha256(ends[node].encode()).hexdigest())
            for node, found in members.items()}


@pytest.mark.parametrize("height", [2, 3, 16])
def test_nodes_and_totals(spark, height, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_PER_PIECE", 7)
    monkeypatch.setattr(conversation_trie, "CHUNK_TURNS", 5)
    random, rows = np.random.default_rng(height), []
    for key in range(0, 180, 2):
        length = 40 if key == 20 else int(random.integers(1, 9))
        rows += [(key, turn, "user" if turn % 2 else None, ["", "yes", "nö", None][int(random.integers(0, 4)) % (turn + 1)], "x")
                 for turn in range(length)]
    rows += [(7, None, "user", "first", None), (7, 0, "user", "second", None), (7, 0, "user", "second", None),
             (None, 1, "user", "nobody's", None)]
    turns = conversation_trie.turn_hashes(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = conversation_trie.trie_nodes(turns, height=height).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == expected_nodes(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    turns = conversation_trie.turn_hashes(spark.createDataFrame([(1, 0, "user", "hello", "x")], SCHEMA))
    ids = spark.createDataFrame([(1,), (2,), (3,)], "conv_id long")
    root = conversation_trie.trie_nodes(turns, ids).filter("depth = 0").first()
    assert (root["n_convs"], root["ends_sha256"]) == (3, hashlib.sha256(b"2,3").hexdigest())
    nothing = conversation_trie.turn_hashes(spark.createDataFrame([], SCHEMA))
    assert conversation_trie.trie_nodes(nothing).count() == 0
