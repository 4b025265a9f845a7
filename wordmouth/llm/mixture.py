"""Mixing sources to target weights with hash thresholds.

Every document has a fixed 64-bit hash.  A source's share of the mix is the set
of its documents whose hash lies below a threshold, so a larger budget always
contains a smaller one and reruns agree.  The threshold comes from histograms:
words are summed by source and leading hash bits, the bucket in which the budget
runs out is found, and only that bucket's documents are summed again by the next
bits, until all 64 are used.  No document is sorted and no source's documents meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmouth.llm.texts import WORD, chosen_rows, numbered_documents, row_number, stored, whole_text

#: Hash bits per histogram level: a source has at most 256 buckets at a time.
LEVEL_BITS = 8
#: Most sources whose table is broadcast, and the shares into which rows are dealt beyond that.
MOST_SOURCES, SHARES = 100_000, 32


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of (source_key, source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn.  Together
    they get ``share`` of all words, none more than ``most`` times its own size;
    what a source can't take goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int") + 1))
               .withColumn("full", F.col("source_size") * most)
               .withColumn("level", F.col("full") / F.col("weight")))
    # The sources that fill up first come first; ``rate`` is what one unit of weight
    # gets if all earlier sources are full and none of the later ones is.
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rated = (weighed.withColumn("budget", F.sum("source_size").over(everything) * share)
             .withColumn("rate", (F.col("budget") - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
                         / F.sum("weight").over(onwards))
             # Of sources with the same level the first has the highest rate, and that one holds.
             .withColumn("open_rate", F.when(F.col("rate") <= F.col("level"), F.struct("level", (-F.col("rate")).alias("minus")))))
    rate = -F.min("open_rate").over(everything)["minus"]
    return (rated.withColumn("target", F.coalesce(F.least("full", rate * F.col("weight")), "full"))
            .select("source_key", "source_size", "target"))


def hash_bits(level: int) -> Column:
    """The bits of ``hash`` that a histogram level looks at; the first level keeps the sign."""
    shifted = F.shiftright("hash", 64 - LEVEL_BITS * (level + 1))
    return shifted if level == 0 else shifted.bitwiseAND(F.lit(2 ** LEVEL_BITS - 1).cast("long"))


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join rows to the table of their sources, so that no source's rows meet in one task.

    Up to ``MOST_SOURCES`` sources are broadcast.  For more, each source stands once
    in every share, and its rows are spread over the shares by their hash.
    """
    if sources.limit(MOST_SOURCES + 1).count() <= MOST_SOURCES:
        return rows.join(F.broadcast(sources), "source_key")
    shared = sources.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return (rows.withColumn("share", F.pmod("hash", F.lit(SHARES)).cast("int"))
            .join(shared, ["source_key", "share"]).drop("share"))


def thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """The hash at which each source's budget runs out.

    ``budgets`` has source_key and ``left``, the words to take.  Returns
    source_key, ``edge`` and ``with_edge``: documents with a smaller hash are
    taken, those at the edge only if that comes nearer to the budget.
    """
    edges = stored(budgets.where("left > 0").select("source_key", "left", F.lit(0).cast("long").alias("edge")))
    for level in range(64 // LEVEL_BITS):
        low = 64 - LEVEL_BITS * level
        inside = with_source(rows, edges)
        if level:
            inside = inside.where(F.shiftright("hash", low) == F.col("edge"))
        upto = Window.partitionBy("source_key").orderBy("bucket")
        sums = (inside.groupBy("source_key", "left", "edge", hash_bits(level).alias("bucket"))
                .agg(F.sum("size").alias("words"))
                .withColumn("reached", F.sum("words").over(upto)))
        edges = (sums.where("reached >= left").groupBy("source_key")
                 .agg(F.min(F.struct("bucket", "edge", "words", (F.col("left") - F.col("reached")
                                                                   + F.col("words")).alias("left"))).alias("b"))
                 .select("source_key", "b.left", "b.words",
                         (F.shiftleft("b.edge", LEVEL_BITS) + F.col("b.bucket")).alias("edge")))
        edges = stored(edges)
    return edges.select("source_key", "edge", (F.col("left") * 2 >= F.col("words")).alias("with_edge"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per document, with its row number: how many times the mix takes it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns row, doc_id, size (words), source_size, target (its source's
    words in the mix) and times, at most ``most`` rounded up.  A source that is to give more than it has repeats documents.
    Null sources form one source; a null or empty text has no words.  Rows that
    repeat both id and text share a hash and so are taken alike.
    """
    return mix_rows(docs.select(row_number(), "doc_id", "text", "source"), weights, share, most)


def mix_rows(numbered: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``mix_sources`` for documents that have a row number."""
    rows = stored(numbered.select(
        "row", "doc_id", "source", F.concat(F.lit("="), "source").alias("source_key"),
        F.regexp_count(whole_text("text"), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.crc32(whole_text("text"))).alias("hash"))
        .withColumn("source_key", F.coalesce("source_key", F.lit(""))))
    sizes = rows.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    plan = stored(source_targets(sizes, weights, share, most)
                  .withColumn("rounds", F.when(F.col("source_size") > 0,
                                               F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
                  .withColumn("left", F.col("target") - F.col("rounds") * F.col("source_size")))
    plan = stored(plan.join(thresholds(rows, plan.select("source_key", "left")), "source_key", "left"))
    extra = (F.col("hash") < F.col("edge")) | ((F.col("hash") == F.col("edge")) & F.col("with_edge"))
    return (with_source(rows.drop("source"), plan)
            .select("row", "doc_id", "size", "source_size", "target",
                    (F.col("rounds") + F.coalesce(extra.cast("int"), F.lit(0))).cast("int").alias("times")))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the mix takes it."""
    documents = numbered_documents(docs)
    rows = documents.select("row", "document.doc_id", "document.text", "document.source")
    return chosen_rows(documents, mix_rows(rows, weights, share, most))
