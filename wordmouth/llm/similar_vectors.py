"""Near-duplicate embeddings by cosine similarity, found exactly with cover trees.

A cover tree has levels of nodes with halving radii.  Every node stands for the
points around one of them and knows how far the farthest is.  Two trees are walked
together from the top: if two nodes lie so far apart that no pair of their points
can be similar, the pair is dropped; if even their farthest points are, all their
pairs are counted at once; only what is left between is taken to the next level,
at last to the points themselves.  So a group of thousands of copies costs a few
comparisons, and no list of pairs is ever made.

Vectors are compared with those of the same label.  The vectors of a large label are
dealt out to blocks of bounded size, each pair of blocks is a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmouth.llm.similar_documents import components
from wordmouth.llm.texts import row_number, written

#: Vectors in one block, about.
BLOCK = 16_384
#: Radii of the levels between the root and the points, for vectors of length one.
RADII = [1.0, 0.5, 0.25, 0.125]
#: Points that are looked at together for new nodes, and pairs of nodes compared at a time.
SEEDS, PAIRS = 256, 1_000_000
#: Slack for rounding: pairs this close to a bound are compared point by point.
SLACK = 1e-9


def distances(dots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * dots, 0))


class CoverTree:
    """The levels of a tree over points of length one.

    ``order`` lists the points so that those of every node stand together.  Each
    level has the nodes' centres, their first place in ``order`` with one end more,
    their covering radii, and the first child of each with one end more.
    """

    def __init__(self, points: np.ndarray):
        self.points, self.order = points, np.arange(len(points))
        starts, self.levels = np.array([0, len(points)]), []
        for radius in [*RADII, 0.0]:
            parts = [self.split(self.order[a:b], radius) for a, b in zip(starts[:-1], starts[1:])]
            self.add(starts, np.cumsum([0, *map(len, parts)]))
            groups = [group for part in parts for group in part]
            self.order = np.concatenate(groups) if groups else self.order
            starts = np.cumsum([0, *map(len, groups)])
        self.add(starts, None)
        for level in self.levels:  # a node's points move within their places until the last level is there
            level["centres"] = points[self.order[level["starts"][:-1]]]
            owner = np.repeat(np.arange(len(level["centres"])), np.diff(level["starts"]))
            away = distances(np.einsum("ij,ij->i", points[self.order], level["centres"][owner]))
            level["cover"] = np.maximum.reduceat(away, level["starts"][:-1])
            level["cover"][np.diff(level["starts"]) == 1] = 0

    def add(self, starts: np.ndarray, children: np.ndarray | None) -> None:
        self.levels.append({"starts": starts, "children": children})

    def split(self, members: np.ndarray, radius: float) -> list[np.ndarray]:
        """Divide a node's points among centres so that each has one within ``radius``; the first stays a centre."""
        if len(members) == 1 or not radius:
            return np.split(members, np.arange(1, len(members)))
        groups = []
        while len(members):
            near = distances(self.points[members[:SEEDS]] @ self.points[members].T) <= radius
            np.fill_diagonal(near, True)
            chosen, covered = [], np.zeros(len(near), bool)
            for i in range(len(near)):
                if not covered[i]:
                    chosen.append(i)
                    covered |= near[i, :len(near)]
            near = near[chosen]
            owner = np.where(near.any(axis=0), near.argmax(axis=0), len(chosen))
            by_owner = np.argsort(owner, kind="stable")  # a centre is the first of its points
            *found, members_left = np.split(members[by_owner], np.cumsum(np.bincount(owner, minlength=len(chosen) + 1))[:-1])
            groups += found
            members = members_left
        return groups


def child_pairs(s: dict, t: dict, below_s: dict, below_t: dict, pairs: np.ndarray):
    """The children of each pair of nodes, pair by pair: (i, j, dot product) in bounded pieces."""
    first_s, first_t = s["children"][pairs[:, 0]], t["children"][pairs[:, 1]]
    n_s, n_t = s["children"][pairs[:, 0] + 1] - first_s, t["children"][pairs[:, 1] + 1] - first_t
    many = n_s * n_t > 4096
    for a, b, n, m in zip(first_s[many], first_t[many], n_s[many], n_t[many]):
        rows = max(1, PAIRS // m)
        for at in range(a, a + n, rows):
            i, j = np.arange(at, min(at + rows, a + n)), np.arange(b, b + m)
            yield i[:, None], j[None, :], below_s["centres"][i] @ below_t["centres"][j].T
    first_s, first_t, n_s, n_t = first_s[~many], first_t[~many], n_s[~many], n_t[~many]
    upto = np.cumsum(n_s * n_t)
    for piece in np.split(np.arange(len(upto)), np.searchsorted(upto, np.arange(PAIRS, upto[-1] if len(upto) else 0, PAIRS))):
        counts = n_s[piece] * n_t[piece]
        pair = np.repeat(piece, counts)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
        i, j = first_s[pair] + place // n_t[pair], first_t[pair] + place % n_t[pair]
        yield i, j, np.einsum("ij,ij->i", below_s["centres"][i], below_t["centres"][j])


def similar_nodes(s: CoverTree, t: CoverTree, least: float):
    """Walk two trees, or one with itself, and yield the places of nodes whose points are all similar.

    Yields (start, end) in ``s`` and in ``t``, as arrays.  Of a tree with itself each
    pair of nodes comes once; a node with itself stands for all pairs within.
    """
    reach, same = distances(np.array(least)), s is t
    pairs = np.zeros((1, 2), np.int64)
    for depth in range(1, len(s.levels)):
        above_s, above_t, at_s, at_t = s.levels[depth - 1], t.levels[depth - 1], s.levels[depth], t.levels[depth]
        last, left = at_s["children"] is None, []
        for i, j, dots in child_pairs(above_s, above_t, at_s, at_t, pairs):
            cover = at_s["cover"][i] + at_t["cover"][j]
            away = distances(dots)
            open_pairs = away <= reach + cover + SLACK
            if same:
                open_pairs &= i < j + (not last)  # a point is no pair with itself
            points = cover == 0
            linked = np.where(points, dots >= least, away + cover <= reach - SLACK)
            i, j = (np.broadcast_to(x, dots.shape)[open_pairs] for x in (i, j))
            linked, points = linked[open_pairs], points[open_pairs]
            yield [at_s["starts"][i[linked]], at_s["starts"][i[linked] + 1],
                   at_t["starts"][j[linked]], at_t["starts"][j[linked] + 1]]
            left.append(np.column_stack([i, j])[~linked])
        pairs = np.concatenate(left)


def connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of the numbers below ``n`` that links a-b lead to, for each."""
    name = np.arange(n)
    while (name[a] != name[b]).any():
        low = np.minimum(name[a], name[b])
        for side in (name[a], name[b], a, b):
            np.minimum.at(name, side, low)
        name = name[name]
    return name


def links_in_block(rows: np.ndarray, vectors: np.ndarray, side: np.ndarray, least: float) -> pd.DataFrame:
    """How many vectors each is linked with, and one that it is connected to.

    With two sides only pairs of vectors from different sides count.
    """
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sides = [np.flatnonzero(side == x) for x in np.unique(side)]
    trees = [CoverTree(vectors[x]) for x in sides]
    s, t, shift = trees[0], trees[-1], len(sides[0]) if len(sides) == 2 else 0
    n = len(rows)
    counts, chained, ends = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64), []
    for a, a_end, b, b_end in similar_nodes(s, t, least):
        b, b_end = b + shift, b_end + shift
        for start, end, others in ((a, a_end, b_end - b), (b, b_end, a_end - a)):
            np.add.at(counts, start, others)
            np.add.at(counts, end, -others)
            np.add.at(chained, start, 1)  # all points of a similar node are connected
            np.add.at(chained, end - 1, -1)
        own = a[a == b]  # within a node, a point is no partner of itself, and each pair was added twice
        np.add.at(counts, own, -(a_end - a)[a == b] - 1)
        np.add.at(counts, a_end[a == b], (a_end - a)[a == b] + 1)
        ends.append(np.stack([a, b]))
    links = np.cumsum(counts[:-1])
    inside = np.flatnonzero(np.cumsum(chained[:-1]) > 0)
    a, b = np.concatenate([*ends, np.stack([inside, inside + 1])], axis=1)
    order = np.concatenate([x[tree.order] for x, tree in zip(sides, trees)])
    found = pd.DataFrame({"row": rows[order], "n_links": links, "leader": rows[order][connected(n, a, b)]})
    return found[found["n_links"] > 0]


def link_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """One row per vector: row number, vec_id, n_links and component_id.

    ``vectors`` needs vec_id, embedding (an array of numbers) and label; other
    columns are ignored.  Two vectors link if their labels and lengths are equal and
    their cosine, in double precision, is ``least`` (above 0) or more.  n_links counts the
    other vectors that one links with; component_id is the smallest vec_id that
    links lead to, its own if there are none.  Null labels, null, empty and zero
    vectors and those with null or non-finite numbers link with nothing.  Rows that
    repeat an id are vectors of their own; null ids are never the smallest, unless a
    component has no other.  An empty table gives an empty result.
    """
    numbered = written(vectors.select(row_number(), "vec_id", "label", "embedding"))
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (numbered.where(F.col("label").isNotNull() & ~unusable & F.exists("embedding", lambda x: x != 0))
              .select("row", "label", F.size("embedding").alias("length"), "embedding"))
    large = (usable.groupBy("label", "length").count().where(F.col("count") > BLOCK)
             .select("label", "length", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    dealt = (usable.join(large, ["label", "length"], "left").fillna(1, ["blocks"])
             .withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def find(block: pd.DataFrame) -> pd.DataFrame:
        side = block["block"].to_numpy()
        if block["low"].iat[0] != block["high"].iat[0] and (side == side[0]).all():
            return pd.DataFrame({"row": [], "n_links": [], "leader": []}, dtype=np.int64)
        return links_in_block(block["row"].to_numpy(), np.stack(block["embedding"]).astype(np.float64), side, least)

    found = written(dealt.select("row", "label", "length", "embedding", "block", "low", "high")
                    .groupBy("label", "length", "low", "high").applyInPandas(find, "row long, n_links long, leader long"))
    names = components(found.where("row <> leader").select(F.col("row").alias("a"), F.col("leader").alias("b")))
    linked = (numbered.select("row", "vec_id").join(names.withColumnRenamed("set_id", "row"), "row"))
    smallest = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = linked.join(smallest, "component").select("row", "component_id")
    return (numbered.select("row", "vec_id").join(found.groupBy("row").agg(F.sum("n_links").alias("n_links")), "row", "left")
            .join(named, "row", "left")
            .select("row", "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
