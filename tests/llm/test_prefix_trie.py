"""The trie of conversation beginnings against one built turn by turn. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from cartlens.llm.prefix_trie import build_prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, path string"


def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(below[c][0] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = leaves, own + sum(below[c][1] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append(
            (min(members[node]), len(node), parent, len(members[node]), len(children[node]), *below[node],
             hashlib.sha256(ends.encode()).hexdigest())
        )
    return rows


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


def test_trie_equals_one_built_turn_by_turn(spark):
    rng = random.Random(11)
    told = {c: [(rng.choice("ua"), rng.choice(["", "x", "xé"])) for _ in range(rng.choice([0, 1, 2, 5, 9]))] for c in range(300)}
    # Copies of one long conversation, in ids that lie far apart, and one that goes on after them.
    told |= {c * 5000: told[7] + [("u", "same")] * 33 for c in range(-3, 90)}
    told[10**12] = told[5000] + [("a", "more")]
    rows = [(c, i, role, text, "x", "y") for c, turns in told.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    trie = build_prefix_trie(spark.createDataFrame(rows, TURNS), ids.union(ids))
    assert in_order(trie.collect()) == in_order(trie_of(told))


def test_odd_turns(spark):
    rows = [
        (1, 2, None, "b"), (1, None, "u", None), (1, 2, None, "b"), (1, 2, "", "a"),
        (2, 0, "u", ""), (None, 0, "u", "nobody's"), (3, 0, "u", "of an unlisted conversation"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (None,)], "conv_id long")
    told = {1: [("u", ""), ("", "a"), ("", "b"), ("", "b")], 2: [("u", "")]}
    assert in_order(build_prefix_trie(turns, ids).collect()) == in_order(trie_of(told))
    turnless = build_prefix_trie(turns.limit(0), ids).collect()
    assert in_order(turnless) == in_order(trie_of({1: [], 2: []}))
    assert build_prefix_trie(turns, ids.limit(0)).count() == 0
