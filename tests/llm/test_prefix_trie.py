"""The conversation trie against a plain count of all beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from dassflow.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, key int, path string"  # the last two clash with names used inside


def some_conversations():
    draw = random.Random(6)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "é"), (None, "hi"), ("user", None), ("", "userhi"), ("us", "erhi")]
    found = [[draw.choice(turns[: draw.choice([2, 7])]) for _ in range(draw.randint(0, 6))] for _ in range(150)]
    return [*found, None, [], found[0], *[[("user", "copy")] * 9] * 40, [("user", "copy")] * 30, [("user", "copy")] * 12 + [("user", "x")]]


def brute_force(rows):
    members, last = defaultdict(list), {}
    for conv_id, turns, *_ in rows:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, depth == len(turns)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(c for c, ended in convs if ended))
        subtree = list(below(node))
        yield (
            min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs), len(children[node]),
            sum(not children[n] for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        )


@pytest.mark.parametrize("local", [0, 60, 10_000])
def test_nodes_equal_brute_force(spark, monkeypatch, local):
    monkeypatch.setattr(prefix_trie, "LOCAL_TURNS", local)
    rows = [(i * 7 % 1000, turns, 1, "x") for i, turns in enumerate(some_conversations())]
    table = spark.createDataFrame([*rows, (None, [("user", "hi")], 1, "x")], SCHEMA).repartition(4)
    found = [tuple(row) for row in prefix_trie.conversation_trie(table).collect()]
    key = lambda row: (row[1], row[0], row[7], *row[3:7])
    assert sorted(found, key=key) == sorted(brute_force(rows), key=key)


def test_no_conversations_have_no_root(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    root = prefix_trie.conversation_trie(spark.createDataFrame([(5, None, 1, "x")], SCHEMA)).collect()
    assert [tuple(row)[:7] for row in root] == [(5, 0, None, 1, 0, 1, 0)]
