"""The trie of conversations against one built by plain Python dictionaries."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from skiplens.llm.prefix_trie import prefix_trie


def plain_trie(said: dict[int, list[tuple[str, str]]]) -> dict:
    """Nodes by (smallest member, depth), from every prefix of every conversation."""
    members = defaultdict(list)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    found = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        found[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None,
            len(convs),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in below if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            sorted(c for c in convs if len(said[c]) == len(path)),
        )
    return found


def trie_rows(trie) -> dict:
    ended = defaultdict(list)
    for r in sorted(trie.ends.collect(), key=lambda r: r.block):
        ended[r.conv_id, r.depth] += r.ended
    rows = trie.nodes.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, ended[r.conv_id, r.depth]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("block_rows", [3, 7, 1000])
def test_nodes_equal_a_plain_trie(spark, block_rows):
    pick = random.Random(block_rows)
    # Made-up turns from few words, so that many conversations begin alike; a third are copies.
    said = {c: [(pick.choice(["user", ""]), pick.choice(["a", "bé", ""])) for _ in range(pick.choice([0, 1, 2, 3, 6]))] for c in range(60)}
    said |= {c: [("user", "same"), ("user", "end")] for c in range(60, 90)} | {90: [("user", "word") for _ in range(50)]}
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "a", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*said, 3, None]], "conv_id long")
    assert trie_rows(prefix_trie(turns, ids, block_rows)) == plain_trie(said)


def test_no_conversations_give_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    trie = prefix_trie(none)
    assert trie.nodes.count() == 0 == trie.ends.count()
    alone = prefix_trie(none, spark.createDataFrame([(5,)], "conv_id long"))
    assert trie_rows(alone) == {(5, 0): (None, 1, 0, 1, 0, [5])}
