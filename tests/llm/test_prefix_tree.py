"""The tree of conversation beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from basketlens.llm import prefix_tree as module
from basketlens.llm.prefix_tree import numbered
from basketlens.llm.queries import shared_beginnings


def plain_tree(chats):
    """Sorted result rows, from every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for chat, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(chat)
        ends[turns].append(chat)
    children = defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, chat_ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(chat_ids) - 1) * len(node[-1][1].encode()) if node else 0
    digest = {n: hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest() for n in members}
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n], digest[n]) for n, m in members.items())


@pytest.mark.parametrize("short", [module.SHORT_LIST, 100])
def test_tree_equals_one_built_turn_by_turn(spark, monkeypatch, short):
    monkeypatch.setattr(module.numbered, "__defaults__", (short,))
    random = np.random.default_rng(7)
    # Conversations made up for the test, with few distinct turns so that beginnings are shared.
    chats = {i: tuple((str(random.choice(["user", ""])), str(random.choice(["a", "é", "ccc"]))) for _ in range(random.integers(0, 7))) for i in range(300)}
    chats |= {i: chats[5] for i in range(300, 400)}
    chats[400] = tuple(("user", str(i)) for i in range(500))
    rows = [(chat, turn if turn else None, role or None, text, "x") for chat, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], "conv_id long, turn long, role string, text string, node string").repartition(3)
    found = shared_beginnings(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long")).collect()
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found) == plain_tree(chats)


def test_list_is_numbered_in_order(spark):
    order = np.random.default_rng(8).permutation(3000).tolist()
    steps = spark.createDataFrame(list(zip(order, [*order[1:], module.END])), "step long, next long")
    assert {r["step"]: r["place"] for r in numbered(steps, 3000, short=400).collect()} == {s: i for i, s in enumerate(order)}


def test_many_ends_are_hashed_in_pieces(spark, monkeypatch):
    ends = spark.range(120_000).selectExpr("id % 3 as node", "id as chat")
    expected = {n: hashlib.sha256(",".join(map(str, range(n, 120_000, 3))).encode()).hexdigest() for n in range(3)}
    assert {r[0]: r[1] for r in module.chat_digests(ends).collect()} == expected


def test_no_conversations_give_no_nodes(spark):
    assert shared_beginnings(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
