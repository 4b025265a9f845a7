"""The tree of shared conversation beginnings, with what a prefix cache would save.

Every distinct sequence of first turns is a node.  A node is named by a 128-bit
digest: the exclusive-or of hashes of its turns, each bound to its place, so that
all prefixes of a conversation come from one running window.

What a node needs from its subtree is added up in shards of whole conversations.
A shard gives the distinct digests slots of a minimal perfect hash, checks each
digest against the one its slot holds, scatters counts into flat arrays and adds
them to the parents' slots, deepest nodes first.  The nodes of all shards are then
summed by digest.  So that these sums add up, each node is owned by its smallest
conversation, and only there its text counts as needed, everywhere else as repeated.
A conversation owns the end of its path, from one depth on: one number tells it all.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmouth.llm.texts import mixed, whole_text, written

#: Rows of a shard, about; a longer conversation is read in parts.
SHARD_ROWS = 50_000
#: Columns that are summed over a node's subtree.
BELOW = ["saved_chars", "n_leaves"]


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation, from the empty one on: one row per turn and one more.

    Returns conv_id, depth, the digest (hi, lo), that of the prefix before it
    (up_hi, up_lo), the characters of the last turn and whether the conversation ends here.
    """
    role, text = whole_text("role"), whole_text("text")
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("turns"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"), F.char_length(text).cast("long").alias("n_chars"))
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id"))
    none = F.lit(0).cast("long")
    starts = ids.distinct().select("conv_id", F.lit(0).alias("turns"), F.lit(None).alias("turn"), none.alias("a"),
                                   none.alias("b"), none.alias("n_chars"))
    order = Window.partitionBy("conv_id").orderBy("turns", F.col("turn").asc_nulls_first(), "a", "b")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (said.unionByName(starts).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
              .withColumn("ends", F.lead("depth").over(order).isNull()))
    for name in "a", "b":
        placed = placed.withColumn(name, F.when(F.col("turns") == 1, F.xxhash64(name, "depth")).otherwise(0))
    return (placed.withColumn("hi", F.bit_xor("a").over(upto)).withColumn("lo", F.bit_xor("b").over(upto))
            .select("conv_id", "depth", "hi", "lo", F.col("hi").bitwiseXOR(F.col("a")).alias("up_hi"),
                    F.col("lo").bitwiseXOR(F.col("b")).alias("up_lo"), "n_chars", "ends"))


class Slots:
    """A minimal perfect hash: distinct digests get the numbers from 0 on, without gaps.

    At each level the digests that are alone at their place are numbered; the
    others go on to the next level.
    """

    def __init__(self, hi: np.ndarray, lo: np.ndarray):
        order = np.lexsort((lo, hi))
        hi, lo = hi[order], lo[order]
        new = np.r_[True, (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])][:len(hi)]
        hi, lo = hi[new], lo[new]
        self.hi, self.lo, self.levels, used = np.empty_like(hi), np.empty_like(lo), [], 0
        while len(hi):
            size = 2 * len(hi)
            place = self.places(hi, lo, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            slots = np.where(alone, used + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            done = alone[place]
            self.hi[slots[place[done]]], self.lo[slots[place[done]]] = hi[done], lo[done]
            used += int(alone.sum())
            hi, lo = hi[~done], lo[~done]

    @staticmethod
    def places(hi: np.ndarray, lo: np.ndarray, level: int, size: int) -> np.ndarray:
        spread = mixed(hi.view(np.uint64) ^ mixed(lo.view(np.uint64) + np.uint64(level + 1)))
        return (spread % np.uint64(size)).astype(np.int64)

    def find(self, hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 if its slot holds another one or there is none."""
        found = np.full(len(hi), -1)
        for level, slots in enumerate(self.levels):
            left = np.flatnonzero(found < 0)
            found[left] = slots[self.places(hi[left], lo[left], level, len(slots))]
        return np.where((self.hi[found] == hi) & (self.lo[found] == lo), found, -1) if self.levels else found


def subtree_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard, with the sums over their subtrees there."""
    hi, lo = rows["hi"].to_numpy(), rows["lo"].to_numpy()
    table = Slots(hi, lo)
    slot, n = table.find(hi, lo), len(table.hi)
    up = np.full(n, -1)
    up[slot] = table.find(rows["up_hi"].to_numpy(), rows["up_lo"].to_numpy())
    depth = np.zeros(n, np.int64)
    depth[slot] = rows["depth"]
    up[depth == 0] = -1
    if (depth[slot] != rows["depth"]).any() or (depth[up[up >= 0]] != depth[up >= 0] - 1).any():
        raise ValueError("two different beginnings of conversations share a digest")
    sums = {}
    for name in ["n_convs", "n_children", *BELOW]:
        sums[name] = np.zeros(n, np.int64)
        np.add.at(sums[name], slot, rows[name].to_numpy())
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[up[level] >= 0]
        for name in BELOW:
            np.add.at(sums[name], up[level], sums[name][level])
    first = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first, slot, rows["conv_id"].to_numpy())
    above = np.zeros((2, n), np.int64)
    above[:, slot] = rows[["up_hi", "up_lo"]].to_numpy().T
    return pd.DataFrame({"hi": table.hi, "lo": table.lo, "up_hi": above[0], "up_lo": above[1], "depth": depth,
                         "conv_id": first, **sums})


def shards(batches):
    """Cut rows sorted by conversation, last turn first, into shards of whole conversations.

    A conversation longer than a shard comes in parts.  The first row of a part
    that is still to come carries the sums of those before.
    """
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(held) < SHARD_ROWS:
            continue
        ids = held["conv_id"].to_numpy()
        start = int(np.argmax(ids == ids[-1]))
        if start:
            yield held.iloc[:start]
            held = held.iloc[start:]
        else:
            yield held.iloc[:-1]
            held = held.iloc[-1:].assign(**{name: held[name].sum() for name in BELOW})
    if held is not None and len(held):
        yield held


def nodes_of_shards(batches):
    for rows in shards(batches):
        yield subtree_sums(rows)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and which conversations end where.

    ``turns`` needs conv_id (a long), turn, role and text; other columns are
    ignored.  Turns count in the order of ``turn``, null first, ties in an order
    that depends on the turns alone.  Null roles and texts are empty.  Turns
    without a conv_id are left out.  ``conversations`` may name more conversations
    that have no turns: they end at the root.  Repeated rows are turns of their own.

    Nodes: hi and lo (the digest), depth, conv_id (the smallest conversation that
    begins so), parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (nodes without children in the subtree) and saved_chars: the characters in
    the subtree that repeat what another conversation has said in the same place.
    Ends: conv_id, hi, lo.  Empty tables give empty results.
    """
    paths = written(prefixes(turns, conversations))
    owned = (paths.groupBy("hi", "lo").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                          F.min(F.col("ends").cast("int")).alias("leaf"))
             .groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.max("leaf").alias("leaf")))

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("long")

    # A conversation's last node is a leaf if all others that reach it end there too.
    rows = (paths.join(owned, "conv_id", "left")
            .select("conv_id", "depth", "hi", "lo", "up_hi", "up_lo", F.lit(1).cast("long").alias("n_convs"),
                    flag(~F.col("ends") & (F.col("depth") + 1 >= F.col("own_from"))).alias("n_children"),
                    (F.col("n_chars") * (1 - flag(F.col("depth") >= F.col("own_from")))).alias("saved_chars"),
                    flag(F.col("ends") & (F.col("leaf") == 1)).alias("n_leaves"))
            .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth")))
    names = ["n_convs", "n_children", *BELOW]
    parts = rows.mapInPandas(nodes_of_shards, "hi long, lo long, up_hi long, up_lo long, depth long, conv_id long, "
                             + ", ".join(f"{name} long" for name in names))
    alike = F.min("depth") == F.max("depth")
    for name in "up_hi", "up_lo":
        alike &= F.min(name) == F.max(name)
    nodes = written(parts.groupBy("hi", "lo").agg(
        F.when(alike, F.min("depth")).otherwise(F.raise_error(F.lit("two beginnings share a digest"))).alias("depth"),
        F.min("up_hi").alias("up_hi"), F.min("up_lo").alias("up_lo"), F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in names)))
    parents = nodes.select(F.col("hi").alias("up_hi"), F.col("lo").alias("up_lo"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("depth > 0").join(parents, ["up_hi", "up_lo"])
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return (root.unionByName(below).select("hi", "lo", "depth", "conv_id", "parent_conv_id", *names),
            paths.where("ends").select("conv_id", "hi", "lo"))


def id_digests(ends: DataFrame) -> DataFrame:
    """For every node where conversations end: the SHA-256 of their ids, ascending and comma-joined.

    The ids of a node pass by in order; only the running digest is held.
    """
    def digest(batches):
        last, running, out = None, None, []
        for batch in batches:
            keys, ids = batch[["hi", "lo"]].to_numpy(), batch["conv_id"].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(keys)]) if len(keys) else ():
                written_ids = ",".join(map(str, ids[a:b].tolist())).encode()
                if last == (key := tuple(keys[a].tolist())):
                    running.update(b"," + written_ids)
                else:
                    if last is not None:
                        out.append((*last, running.hexdigest()))
                    last, running = key, hashlib.sha256(written_ids)
            yield pd.DataFrame(out, columns=["hi", "lo", "ends_sha256"])
            out = []
        if last is not None:
            yield pd.DataFrame([(*last, running.hexdigest())], columns=["hi", "lo", "ends_sha256"])

    return (ends.repartition("hi", "lo").sortWithinPartitions("hi", "lo", "conv_id")
            .mapInPandas(digest, "hi long, lo long, ends_sha256 string"))
