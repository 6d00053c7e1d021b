"""The prefix trie against a trie built in plain Python; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from strainline.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(turns: list[tuple], empty: set[int]) -> set[tuple]:
    conversations = {c: [] for c in empty}
    for conv, turn, role, text, _ in turns:
        conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((r, t) for *_, r, t in sorted(x)) for c, x in conversations.items()}
    members = defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    out = set()
    for node, ids in members.items():
        inside = [x for x in members if x[: len(node)] == node]
        leaves = sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in inside) for x in inside)
        out.add(
            (
                ids[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(ids),
                sum(len(x) == len(node) + 1 for x in inside),
                leaves,
                sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in inside if x),
                hashlib.sha256(",".join(str(c) for c in ids if paths[c] == node).encode()).hexdigest(),
            )
        )
    return out


def made_up_turns() -> list[tuple]:
    random.seed(3)
    turns = []
    for conv in random.sample(range(5, 2000), 150):
        if conv % 3 and turns:  # open like an earlier conversation, or repeat it wholly
            other = random.choice(turns)[0]
            own = sorted((t for t in turns if t[0] == other), key=lambda t: (t[1] is not None, t[1] or 0))
            turns += [(conv, *t[1:]) for t in own[: random.randint(1, len(own))]]
        for turn in range(20, 20 + random.randint(0 if conv % 3 else 1, 5)):
            turns.append((conv, turn, random.choice(["user", "tool", None]), random.choice(["yes", "nö", "", None, f"about {random.random()}"]), "x"))
    return [*turns, (7000, None, "user", "first", ""), (7000, 0, "user", "second", ""), (7000, 0, "user", "second", "")]


def test_nodes_agree_with_a_plain_trie(spark):
    turns, empty = made_up_turns(), {1, 9000}
    table, others = spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(c,) for c in empty], "conv_id long")
    expected = plain_trie(turns, empty)
    found = [tuple(r) for r in prefix_trie.prefix_trie(table, others).collect()]
    assert len(found) == len(expected)
    assert set(found) == expected


def test_a_crowded_sketch_changes_nothing(spark, monkeypatch):
    turns, sketch = made_up_turns(), prefix_trie.more_than_one
    # Two of three counters are full, so many prefixes of one conversation look shared.
    monkeypatch.setattr(prefix_trie, "more_than_one", lambda digests: sketch(digests) | (np.arange(prefix_trie.HASHES << prefix_trie.COUNTER_BITS) % 3 > 0))
    found = prefix_trie.prefix_trie(spark.createDataFrame(turns, SCHEMA)).collect()
    assert {tuple(r) for r in found} == plain_trie(turns, set())


def test_empty_table_and_rows_without_conversation(spark):
    turns = spark.createDataFrame([(None, 1, "user", "lost", "")], SCHEMA)
    assert prefix_trie.prefix_trie(turns).collect() == []
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []
