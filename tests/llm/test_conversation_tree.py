"""The tree of conversation beginnings against plain Python.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from wordmouth.llm import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, hi string"


def expected(turns: list, extra: list) -> dict:
    """Node by its sequence of turns: all columns of the result."""
    talks: dict = {i: [] for i in extra}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(said)] for c, said in talks.items()}
    members: dict = {}
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    nodes = {}
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = {p[:-1] for p in members if p}
        ends = sorted(c for c in convs if len(talks[c]) == len(path))
        nodes[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None, len(convs),
            sum(p[:-1] == path for p in members if p), sum(p not in children for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None)
    return nodes


def result(spark, turns: list, extra: list) -> dict:
    table = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(i,) for i in extra], "conv_id long")
    nodes, ends = conversation_tree.prefix_tree(table, ids)
    rows = nodes.join(conversation_tree.id_digests(ends), ["hi", "lo"], "left").collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars,
                                   r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("shard_rows", [50_000, 7])
def test_tree_matches_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(conversation_tree, "SHARD_ROWS", shard_rows)
    rng = random.Random(3)
    turns = [(5, None, "user", "é🎉"), (5, None, None, "b"), (None, 0, "user", "lost"), (6, 0, None, None),
             (6, 0, None, None), (7, 0, "", "")]
    turns += [(8, k, "user", "again") for k in range(60)] + [(9, k, "user", "again") for k in range(40)]
    for conv in range(20, 90):
        turns += [(conv, k, "ab"[k % 2], rng.choice(["yes", "no", "well"])) for k in range(rng.randint(1, 6))]
    turns += [(conv, k, "system", "the same") for conv in range(100, 140) for k in range(3)]
    assert result(spark, turns, [1, 2, 5]) == expected(turns, [1, 2, 5])


def test_no_conversations(spark):
    assert result(spark, [], []) == {}
    assert result(spark, [], [4]) == expected([], [4])


def test_slots_are_minimal_and_checked():
    rng = np.random.default_rng(1)
    hi, lo = rng.integers(-2 ** 63, 2 ** 63 - 1, (2, 5000))
    hi[2500:] = hi[:2500]  # halves of digests may repeat
    table = conversation_tree.Slots(np.r_[hi, hi], np.r_[lo, lo])
    assert sorted(table.find(hi, lo)) == list(range(5000))
    assert (table.find(hi, lo + 1) == -1).all()
