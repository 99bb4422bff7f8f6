"""The trie of conversations against one built from nested loops. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from chanlake.llm.prefix_trie import prefix_trie
from chanlake.llm.spilling_queue import SpillingQueue


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv_id)
    out = set()
    for node, convs in members.items():
        under = [other for other in members if other[: len(node)] == node]
        children = [other for other in under if len(other) == len(node) + 1]
        leaves = [u for u in under if not any(len(v) == len(u) + 1 and v[:-1] == u for v in under)]
        saved = sum((len(members[u]) - 1) * len(u[-1][1].split()) for u in under if u)
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return out


@pytest.mark.parametrize("shard_rows", [1, 12, 60, 10_000])
def test_matches_plain_trie(spark, shard_rows):
    r = random.Random(4)
    talks: dict[int, list[tuple[str, str]]] = {}
    for i in range(120):
        begin = r.choice(list(talks.values()))[: r.randrange(5)] if talks and i % 3 else []
        talks[i * 7 % 121] = begin + [(r.choice(["user", "assistant", ""]), r.choice(["", "a b", "one  two\nthree", "é"])) for _ in range(r.randrange(4))]
    talks[500] = [("user", f"line {i} of many") for i in range(70)]
    talks[501] = talks[500][:65]
    odd = {0: None, 1: 5, 2: 6}  # turn numbers: null comes first, gaps do not matter
    rows = [(c, odd.get(i, 10 * i), role or None, text or None, 1) for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    everyone = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id long")
    got = [tuple(row) for row in prefix_trie(turns, everyone, shard_rows).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(talks)


def test_empty_table_and_null_id(spark):
    turns = spark.createDataFrame([(None, 1, "user", "hi there")], "conv_id long, turn long, role string, text string")
    got = sorted(tuple(row)[:7] for row in prefix_trie(turns).collect())
    assert got == [(None, 0, None, 1, 1, 1, 0), (None, 1, None, 1, 0, 1, 0)]
    assert prefix_trie(turns.limit(0)).count() == 0


def test_queue_gives_all_items_in_order():
    r = random.Random(1)
    queue, plain = SpillingQueue(limit=10), []
    for _ in range(3000):
        if plain and r.random() < 0.4:
            plain.sort()
            assert queue.first() == plain[0] == queue.pop()
            del plain[0]
        else:
            item = (r.randrange(500), r.randrange(3))
            queue.push(item)
            plain.append(item)
    assert queue.written > 20
    assert [queue.pop() for _ in plain] == sorted(plain)
    assert queue.first() is None
