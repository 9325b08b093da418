"""The trie of shared openings against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from parcelframe.llm.prefix_trie import build_trie, gather_turns


def brute_force(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(talks[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        out.append((min(ids), len(node), parent, len(ids), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@pytest.mark.parametrize("block_turns", [10**6, 25, 3])
def test_nodes_equal_brute_force(spark, block_turns):
    """Made-up chats over a tiny vocabulary, many of them copies, cut into one block, several, and very small ones."""
    dice = random.Random(3)
    talks = {i: [(dice.choice("ab"), dice.choice(["", "é", "long text"])) for _ in range(dice.randrange(1, 6))] for i in range(60)}
    talks |= {i: talks[7] for i in range(60, 90)} | {100: [("a", "é")] * 40, 101: [("a", "é")] * 41}
    rows = [(i, None if k == 0 else k, r or None, t or None, "x") for i, turns in talks.items() for k, (r, t) in enumerate(turns)]
    dice.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, path string")
    found = build_trie(gather_turns(table), block_turns).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(talks)


def test_conversations_without_turns_or_ids(spark):
    table = spark.createDataFrame([(1, None), (2, []), (None, [(b"0" * 16, 4)])], "conv_id bigint, turns array<struct<digest: binary, characters: int>>")
    found = {r.depth: r for r in build_trie(table).collect()}
    assert (found[0].conv_id, found[0].n_convs, found[0].n_children, found[0].n_leaves) == (1, 3, 1, 1)
    assert found[0].ends_sha256 == hashlib.sha256(b"1,2").hexdigest()
    assert (found[1].conv_id, found[1].parent_conv_id, found[1].n_convs) == (None, 1, 1)


def test_no_conversations(spark):
    assert build_trie(spark.range(0).select(F.col("id").alias("conv_id"), F.array().cast("array<struct<digest: binary, characters: int>>").alias("turns"))).isEmpty()
