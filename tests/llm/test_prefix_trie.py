"""The tree of openings against plain dictionaries, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from marquee.llm import prefix_trie as module
from marquee.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, through in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(through) - 1) * len(node[-1][1].split()) if node else 0
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children.get(n, ())), leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest()) for n, m in members.items()}


def _rows(conversations):
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_totals_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "SPAN", 3)
    monkeypatch.setattr(module, "ID_RANGE", 4)
    rng = random.Random(1)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "yes", "no no", "one two three"]))
    conversations = {c: [turn() for _ in range(rng.randint(1, 6))] for c in range(-5, 60)}
    conversations |= {c: conversations[3] for c in range(100, 140)}
    conversations |= {200: [turn() for _ in range(60)], 201: [], 202: []}
    conversations[203] = conversations[200][:50] + [("user", "other end")]
    df = spark.createDataFrame(_rows(conversations), SCHEMA).repartition(4)
    named = spark.createDataFrame([(c,) for c in conversations] + [(None,), (201,)], "conv_id long")
    found = [tuple(r) for r in prefix_trie(df, named).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(conversations)


def test_odd_turns(spark):
    # Null numbers come first, null roles and texts are empty, repeated rows are turns of their own.
    rows = [(1, 5, "user", "b"), (1, None, None, None), (1, 9, "user", "c"), (1, 9, "user", "c"), (None, 1, "user", "x")]
    found = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == _expected({1: [("", ""), ("user", "b"), ("user", "c"), ("user", "c")]})


@pytest.mark.parametrize("rows", [[], [(None, 1, "user", "x")]])
def test_no_conversations(spark, rows):
    assert prefix_trie(spark.createDataFrame(rows, SCHEMA)).count() == 0
