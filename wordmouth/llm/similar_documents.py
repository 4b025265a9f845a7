"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with the same shingles are one set.  Each set becomes a point: its
shingles are hashed into groups and the coordinates count them.  Two sets can't
share more than the summed minima of their coordinates, so an R-tree, whose
boxes bound these minima for many points at once, finds the few pairs that may be
similar enough; their shingles are then compared exactly.

One tree of a whole corpus would have boxes that all overlap, so there is a tree
for every block of sets that share a MinHash value.  A pair at the least
similarity of 0.75 misses all 16 blocks with a chance of 0.25^16, below one in
four thousand million.

A large group of copies isn't compared pair by pair.  First every set is paired
with one leading set per block, and these pairs are compared.  Then the trees mark
the sets that may still be similar to one of another component; their shingles are
sent to the block and compared there, and only links that connect two components
leave it.  So what is sent and returned grows with the sets, not with their pairs.

A block of many sets is dealt out to parts of bounded size, each with a tree of
its own.  The same few leading sets go to every part, so that a large group is
connected across parts; later, all sets outside the block's largest component
visit all parts, so that no pair is missed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmouth.llm.texts import (chosen_rows, mixed, numbered, numbered_documents, stored, whole_text, window_hashes,
                                 word_hashes, written)

SHINGLE = 5
GROUPS = 64
#: Groups of the points that decide between sets of one large family.
FINE_GROUPS = 256
BLOCKS = 16
#: The largest count of a group; it stands for any number from there on.
FULL = 65_535
#: Sets in one tree, about; larger blocks are divided.
MOST_SETS = 8192
#: Sets of a divided block, about, that lead in all its parts.
LEADERS = 256
#: Pairs held before they are passed on.
MOST_PAIRS = 200_000
SEEDS = mixed(np.arange(1, BLOCKS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; a shorter text is one shingle."""
    words = word_hashes(text.encode("utf-8", "replace").lower().split())  # bytes.lower() changes A-Z only
    if 0 < len(words) < SHINGLE:
        return window_hashes(words, len(words)) ^ np.uint64(len(words))
    hashes = np.sort(window_hashes(words, SHINGLE))
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    return hashes[first]  # as np.unique() gives them, which takes far longer for a text


def set_id(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def point_of(hashes: np.ndarray, groups: int) -> np.ndarray:
    """The number of hashes in each group, 65,535 at most; the top bits name the group.

    Where both sets have so many in a group, any overlap is taken for possible.
    """
    shift = np.uint64(65 - groups.bit_length())
    return np.minimum(np.bincount((hashes >> shift).astype(np.int64), minlength=groups), FULL).astype("<u2")


def describe(batches):
    """Each document's set: its id, size, blocks and point."""
    for batch in batches:
        out = []
        for text in batch["text"]:
            hashes = shingles(text)
            if len(hashes):
                blocks = mixed(mixed(hashes[None, :] ^ SEEDS[:, None]).min(axis=1) ^ SEEDS).view(np.int64)
                out.append((len(hashes), set_id(hashes), blocks, point_of(hashes, GROUPS).tobytes()))
            else:
                out.append((0, None, None, None))
        yield pd.concat([batch[["row", "doc_id"]].reset_index(drop=True),
                         pd.DataFrame(out, columns=["n_shingles", "set_id", "blocks", "point"])
                         .astype({"set_id": "Int64"})], axis=1)


class RTree:
    """Points packed into nodes of ``fan`` children, each with its largest coordinates and its range of sizes."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, fan: int = 16):
        self.points, self.sizes, self.fan = points, sizes, fan
        self.has_full = bool((points == FULL).any())
        # Neighbours in size, then in their two largest groups, share a node.
        self.order = np.lexsort((*np.argsort(points, axis=1)[:, -2:].T, np.log2(sizes + 1).round(1)))
        top, low, high = points[self.order], sizes[self.order], sizes[self.order]
        self.levels = [(top, low, high)]
        while len(top) > fan:
            cuts = np.arange(0, len(top), fan)
            top, low, high = (np.maximum.reduceat(top, cuts), np.minimum.reduceat(low, cuts),
                              np.maximum.reduceat(high, cuts))
            self.levels.append((top, low, high))

    def near(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """The points that may share ``percent`` of their union with ``point``."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, low, high = self.levels[depth]
            if len(nodes) < len(top):
                top, low, high = top[nodes], low[nodes], high[nodes]
            both = np.minimum(top, point)
            shared = both.sum(axis=1, dtype=np.int64)
            if self.has_full:
                shared[(both == FULL).any(axis=1)] = size
            # The smallest set in a node needs the least overlap.
            fits = ((100 + percent) * shared >= percent * (low + size)) & (100 * high >= percent * size) \
                & (100 * size >= percent * low)
            nodes = nodes[fits]
            if depth:
                below = len(self.levels[depth - 1][0])
                nodes = (nodes[:, None] * self.fan + np.arange(self.fan)).ravel()
                nodes = nodes[nodes < below]
        return self.order[nodes]


def leading_pairs(ids, tree: RTree, percent: int, block):
    """Pair every set of a block with a leading set that may be similar.

    A set without a leader leads those near it.  If all of these have leaders
    already, it is paired with one of them.  Yields arrays of pairs.
    """
    led = np.zeros(len(ids), bool)
    for i in np.argsort(ids):
        if not led[i]:
            led[i] = True
            near = tree.near(tree.points[i], tree.sizes[i], percent)
            near = near[near != i]
            new = near[~led[near]]
            led[new] = True
            near = ids[new if len(new) else near[:1]]
            if len(near):
                yield np.column_stack([np.minimum(near, ids[i]), np.maximum(near, ids[i])])


def chosen_sets(sets: dict[str, np.ndarray], rows) -> dict[str, np.ndarray]:
    """Some of the rows of each column.

    Most blocks have two or three sets, for which slicing a data frame takes longer than comparing them.
    """
    return {name: values[rows] for name, values in sets.items()}


def open_sets(block: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The sets outside the largest component of a block."""
    names, counts = np.unique(block["component"], return_counts=True)
    return chosen_sets(block, block["component"] != names[counts.argmax()])


def marked_sets(ids, tree: RTree, percent: int, block, guests=None):
    """Mark the sets of a block that may be similar to one of another component, with that one.

    With ``guests``, sets from other parts of the block, the pairs of a guest and a
    set of this part.  A pair that shares several blocks counts in the first of them
    only.  Yields arrays of (block, part, guest, set_id).
    """
    components, blocks = block["component"], np.stack(block["blocks"])
    here, part, seen = block["block"][0], block["part"][0], np.zeros(len(ids), bool)
    visiting = guests is not None
    sets = guests if visiting else open_sets(block)
    for own, size, component, its_blocks, point in zip(*(sets[name] for name in (
            "set_id", "n_shingles", "component", "blocks", "point"))):
        near = tree.near(np.frombuffer(point, "<u2"), size, percent)
        near = near[components[near] != component]
        near = near[its_blocks[(blocks[near] == its_blocks).argmax(axis=1)] == here]
        if len(near):
            yield np.array([[here, part, visiting, own]])
            near = near[~seen[near]]
            seen[near] = True
            yield np.column_stack([np.full((len(near), 3), [here, part, 0]), ids[near]])


def connecting_links(ids, tree: RTree, percent: int, block, guests=None):
    """Compare the shingles of marked sets; yields links (a, b) that connect two components, each pair of components once."""
    shingles_here = [np.frombuffer(h, np.uint64) for h in block["hashes"]]
    flat, lengths = np.concatenate(shingles_here), np.array(list(map(len, shingles_here)))
    starts = np.cumsum(lengths) - lengths
    components = block["component"].copy()
    joined: dict[int, int] = {}  # components of guests that have been connected to one of this block
    sets = open_sets(block) if guests is None else guests
    for own, size, component, hashes in zip(*(sets[name] for name in ("set_id", "n_shingles", "component", "hashes"))):
        hashes = np.frombuffer(hashes, np.uint64)
        while component in joined:
            component = joined[component]
        near = tree.near(point_of(hashes, FINE_GROUPS), size, percent)
        near = near[components[near] != component]
        if not len(near):
            continue
        n = lengths[near]
        cuts = np.cumsum(n) - n
        theirs = flat[np.arange(n.sum()) + np.repeat(starts[near] - cuts, n)]
        found = hashes[np.minimum(np.searchsorted(hashes, theirs), size - 1)] == theirs
        both = np.add.reduceat(found.astype(np.int64), cuts)
        near = near[100 * both >= percent * (n + size - both)]
        others, first = np.unique(components[near], return_index=True)
        for other, j in zip(others.tolist(), near[first].tolist()):
            yield np.array([[own, ids[j]]])
            joined[other] = component
            components[components == other] = component


def in_blocks(choose, percent: int, columns: list[str]):
    """Read sets sorted by block, part and guest, and apply ``choose`` to each part.

    Only one part is held at a time; its guests come after it and pass by in batches.
    The sets come with a ``point`` or with their shingles.
    """
    def find(batches):
        rest, hosts = None, {}
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch[["block", "part", "guest"]].to_numpy(np.int64)
            cuts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            if keys[-1, 2]:
                cuts = np.r_[cuts, len(batch)]
            yield from parts(batch, keys, cuts, hosts)
            rest = batch.iloc[cuts[-1]:] if cuts[-1] < len(batch) else None  # the last part may go on
        if rest is not None:
            yield from parts(rest, rest[["block", "part", "guest"]].to_numpy(np.int64), [0, len(rest)], hosts)

    def parts(batch, keys, cuts, hosts):
        found, n = [], 0
        for rows in chosen(batch, keys, cuts, hosts):
            found.append(rows)
            n += len(rows)
            if n > MOST_PAIRS:
                yield pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=columns)
                found, n = [], 0
        if n:
            yield pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=columns)

    def chosen(batch, keys, cuts, hosts):
        sets = {name: batch[name].to_numpy() for name in batch}
        for a, b in zip(cuts[:-1], cuts[1:]):
            divided = keys[a, 1] >= 0
            if keys[a, 2]:
                if hosts.get("key") == tuple(keys[a, :2]):
                    yield from choose(hosts["ids"], hosts["tree"], percent, hosts["rows"], chosen_sets(sets, slice(a, b)))
            elif b - a > 1 or divided:
                block = chosen_sets(sets, slice(a, b))
                if "point" in block:
                    points = np.frombuffer(b"".join(block["point"]), "<u2").reshape(b - a, -1)
                else:
                    points = np.stack([point_of(np.frombuffer(h, np.uint64), FINE_GROUPS) for h in block["hashes"]])
                tree = RTree(points, block["n_shingles"])
                if divided:
                    hosts.update(key=tuple(keys[a, :2]), ids=block["set_id"], tree=tree, rows=block)
                yield from choose(block["set_id"], tree, percent, block)
    return find


def large_blocks(members: DataFrame) -> DataFrame:
    """The blocks of more than ``MOST_SETS`` sets: into how many parts they go, and the last set id that leads in all."""
    last = F.lit(-2.0 ** 63) + F.lit(2.0 ** 64 * LEADERS) / F.col("n")  # ids are spread evenly
    return (members.groupBy("block").agg(F.count("*").alias("n")).where(F.col("n") > MOST_SETS)
            .select("block", F.ceil(F.col("n") / MOST_SETS).cast("int").alias("parts"), last.alias("last_leader")))


def dealt(rows: DataFrame, large: DataFrame, everywhere) -> DataFrame:
    """Add ``part`` and ``guest`` to the sets of blocks: those of large blocks go to one part, or ``everywhere``.

    """
    own = F.coalesce(F.pmod(F.xxhash64("set_id"), "parts").cast("int"), F.lit(-1))
    return (rows.join(large, "block", "left").withColumn("own", own)
            .withColumn("part", F.explode(F.when(everywhere, F.sequence(F.lit(0), F.col("parts") - 1))
                                          .otherwise(F.array("own"))))
            .withColumn("guest", (F.col("part") != F.col("own")).cast("int")).drop(*large.drop("block").columns, "own"))


def compare(percent: int):
    """Keep the pairs whose shingles are similar enough."""
    def check(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch["hashes_a"], batch["hashes_b"]):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.loc[keep, ["a", "b"]]
    return check


def shingle_bytes(texts: pd.Series) -> pd.DataFrame:
    """The shingles of each text, and their fine point."""
    found = [shingles(text) for text in texts]
    return pd.DataFrame({"hashes": [h.tobytes() for h in found], "point": [point_of(h, FINE_GROUPS).tobytes() for h in found]})


def linked(pairs: DataFrame, hashes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough."""
    return (pairs.join(hashes.select(F.col("set_id").alias("a"), F.col("hashes").alias("hashes_a")), "a")
            .join(hashes.select(F.col("set_id").alias("b"), F.col("hashes").alias("hashes_b")), "b")
            .mapInPandas(compare(percent), "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """(set_id, component) of every linked set: the smallest set id that links lead to.

    Every round a set takes the smallest name among its neighbours and then the
    name of that name, so that long chains shrink fast.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    names = stored(both.groupBy(F.col("a").alias("set_id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (both.join(names.withColumnRenamed("set_id", "b"), "b").groupBy(F.col("a").alias("set_id"))
                .agg(F.min("component").alias("near")))
        jump = names.select(F.col("set_id").alias("component"), F.col("component").alias("beyond"))
        new = stored(names.join(near, "set_id").join(jump, "component", "left")
                     .select("set_id", F.least("component", "near", "beyond").alias("component"),
                             (F.least("near", "beyond") < F.col("component")).alias("changed")))
        names = new.select("set_id", "component")
        if not new.where("changed").head(1):
            return names


def group_similar(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: row number, doc_id, n_shingles, component and component_id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are
    compared by their distinct 5-word shingles, A-Z in lower case.  Two documents
    link when they share at least ``percent`` of the union; linked documents have
    the same component, and component_id is its smallest doc_id.  A text of fewer words is one shingle.  A
    document without words links with nothing and has its own id and no component.  Null ids are
    never the smallest, unless a component has no other.  Repeated rows share a
    component; an empty table gives an empty result.
    """
    return group_rows(numbered(docs), percent)


def group_rows(texts: DataFrame, percent: int) -> DataFrame:
    """``group_similar`` for a stored table of row number, doc_id and text."""
    kind = dict(texts.dtypes)["doc_id"]
    described = written(texts.mapInPandas(describe, f"row long, doc_id {kind}, n_shingles long, set_id long, "
                                                    "blocks array<long>, point binary"))
    # Of equal sets, one row stands for all.
    chosen = described.where("set_id is not null").groupBy("set_id").agg(F.min("row").alias("row"),
                                                                         F.min("doc_id").alias("doc_id"))
    # Only blocks that several sets share matter, and only the sets in them.
    alone = chosen.select("row").join(described.select("row", "set_id", F.explode("blocks").alias("block")), "row")
    shared = alone.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").select("block")
    meeting = alone.join(shared, "block").groupBy("set_id").agg(F.collect_set("block").alias("shared"), F.min("row").alias("row"))
    sets = written(described.select("row", "set_id", "n_shingles", "blocks", "point").join(meeting.select("row", "shared"), "row"))
    members = sets.select(F.explode("shared").alias("block"), "set_id", "n_shingles", "point")

    def in_parts(rows: DataFrame, choose, columns: str) -> DataFrame:
        names = [column.split()[0] for column in columns.split(", ")]
        return written(rows.repartition("block", "part").sortWithinPartitions("block", "part", "guest")
                       .mapInPandas(in_blocks(choose, percent, names), columns).distinct())

    large = stored(large_blocks(members))
    first = in_parts(dealt(members, large, F.col("set_id") <= F.col("last_leader")).withColumn("guest", F.lit(0)),
                     leading_pairs, "a long, b long")
    # In a divided block a set may not have met those like it yet.
    active = (first.select(F.explode(F.array("a", "b")).alias("set_id"))
              .union(members.select("block", "set_id").join(large, "block").select("set_id")).distinct())
    hashes = written(texts.join(sets.join(active, "set_id").select("row", "set_id"), "row")
                     .select("set_id", F.pandas_udf(shingle_bytes, "hashes binary, point binary")("text").alias("s")).select("set_id", "s.*"))
    links = stored(linked(first, hashes, percent))
    # A set without links so far is a component of its own.
    named = stored(active.join(components(links), "set_id", "left")
                   .select("set_id", F.coalesce("component", "set_id").alias("component")))
    waiting = (sets.select("set_id", "n_shingles", "blocks", F.explode("shared").alias("block"))
               .join(named, "set_id"))
    unsettled = waiting.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    homes = large.select("block", "parts", F.lit(None).cast("long").alias("home"))
    if large.head(1):
        homes = stored(waiting.join(large, "block").groupBy("block", "parts", "component").count()
                       .groupBy("block", "parts").agg(F.max_by("component", "count").alias("home")))
    open_members = waiting.join(unsettled.where("low < high").select("block"), "block")
    marks = in_parts(dealt(open_members, homes, F.col("component") != F.col("home"))
                     .join(hashes.select("set_id", "point"), "set_id"), marked_sets,
                     "block long, part long, guest long, set_id long")
    second = in_parts(marks.join(named, "set_id").join(hashes.select("set_id", "hashes"), "set_id")
                      .withColumn("n_shingles", (F.octet_length("hashes") / 8).cast("long")), connecting_links, "a long, b long")
    names = components(links.union(second))
    smallest = (chosen.join(names, "set_id").groupBy("component").agg(F.min("doc_id").alias("component_id"))
                .join(names, "component").select("set_id", "component", "component_id"))
    own = chosen.join(smallest, "set_id", "left").select(
        "set_id", F.coalesce("component", "set_id").alias("component"),
        F.coalesce("component_id", "doc_id").alias("component_id"))
    return (described.select("row", "doc_id", "n_shingles", "set_id").join(own, "set_id", "left")
            .select("row", "doc_id", "n_shingles", "component",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_similar(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each component and all without words."""
    documents = numbered_documents(docs)
    texts = documents.select("row", "document.doc_id", whole_text("document.text").alias("text"))
    rows = group_rows(texts, percent).select("row", "doc_id", F.coalesce("component", "row").alias("component"),
                                               F.col("component").isNull().alias("empty"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.groupBy("component", "empty").agg(F.min(order).alias("first"))
    return chosen_rows(documents, first.select("first.row", F.lit(1).alias("times")))
