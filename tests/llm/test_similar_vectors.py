"""Linked embeddings against a comparison of all pairs.  The vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from wordmouth.llm import similar_vectors

SCHEMA = "vec_id long, label int, embedding array<double>, row string, component string"


def made_up(rng: np.random.Generator) -> list:
    near = rng.normal(size=(6, 8))
    rows = [(near[k % 6] + rng.normal(size=8) * rng.choice([0, .02, .15, .3]), [1, 1, 2, None][k % 4]) for k in range(400)]
    rows += [(rng.normal(size=8), 1) for _ in range(200)]
    rows += [(row * 1e200, 1) for row, _ in rows[:3]]
    rows = [(v.tolist(), label) for v, label in rows]
    rows += [(None, 1), ([], 1), ([0.0] * 8, 1), ([None] + [1.0] * 7, 1), ([float("nan")] * 8, 1),
             ([float("inf")] + [1.0] * 7, 1), ([1.0], 1), ([2.0], 1), ([-2.0], 1)]
    ids = rng.permutation(len(rows)).tolist()
    return [(i, label, v) for i, (v, label) in zip(ids, rows)] + [(None, 1, [3.0]), (7000, 2, [1.0]), (7000, 2, [1.0])]


def expected(rows: list, least: float) -> list:
    unit = []
    for _, label, v in rows:
        x = np.array([np.nan if a is None else a for a in v or [0]], float)
        x = x / np.abs(x).max() if label is not None and np.isfinite(x).all() and x.any() else None
        unit.append(None if x is None else x / np.linalg.norm(x))
    links = {k: [j for j in range(len(rows)) if j != k and unit[k] is not None and unit[j] is not None
                 and rows[j][1] == rows[k][1] and len(unit[j]) == len(unit[k]) and unit[j] @ unit[k] >= least]
             for k in range(len(rows))}
    out = []
    for k in links:
        seen, todo = {k}, [k]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        out.append((str(rows[k][0]), len(links[k]), min(ids, default=None)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [16_384, 60])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    rows = made_up(np.random.default_rng(4))
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    found = similar_vectors.link_vectors(table).collect()
    assert sorted(((str(r.vec_id), r.n_links, r.component_id) for r in found), key=str) == expected(rows, 0.93)


@pytest.mark.parametrize("least", [0.3, 0.8, 0.93, 0.999])
def test_trees_count_every_link(monkeypatch, least):
    monkeypatch.setattr(similar_vectors, "SEEDS", 5)
    monkeypatch.setattr(similar_vectors, "PAIRS", 900)
    rng = np.random.default_rng(5)
    v = np.repeat(rng.normal(size=(30, 5)), 10, axis=0) + rng.normal(size=(300, 5)) * rng.choice([0, .05, .3], (300, 1))
    side = rng.integers(0, 2, 300)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    for sides in (np.zeros(300, int), side):
        pairs = (unit @ unit.T >= least) & ~np.eye(300, dtype=bool)
        if sides.any():
            pairs &= sides[:, None] != sides
        found = similar_vectors.links_in_block(np.arange(300), v, sides, least).set_index("row")["n_links"]
        assert found.reindex(range(300), fill_value=0).tolist() == pairs.sum(axis=1).tolist()


def test_no_vectors(spark):
    assert similar_vectors.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
