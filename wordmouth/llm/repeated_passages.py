"""Passages that repeat across documents, found by level-wise doubling.

Windows of half the length are looked at first.  Only where such a window
repeats somewhere in the corpus are the windows of twice the length around it
compared, so most of a text never leaves its task.  At the first level one window
stands for many: of the short windows inside each long one only that with the
smallest hash is sent.  Equal long windows choose equal short ones, so no repeat
is missed.

Repeats within one Arrow batch are settled there, and each batch sends one row
per distinct window: a passage that a third of all documents share reaches
another task once per batch, not once per document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmouth.llm.texts import mixed, row_number, whole_text, window_hashes, word_hashes
from wordmouth.session import work_dir


def chosen_windows(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` words the position of its smallest half-length
    window, and the hashes of all half-length windows."""
    half = length // 2
    short = window_hashes(words, half)
    inside = length - half + 1
    if len(short) < inside:
        return np.empty(0, np.int64), short
    views = np.lib.stride_tricks.sliding_window_view(short, inside)
    return views.argmin(axis=1) + np.arange(len(views)), short


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def candidates(length: int):
    """The chosen short windows of each document, as rows (row, hash, known).

    ``known`` marks those that repeat within the batch.  The others, and one of
    each repeated kind, are rows that have to meet their like.
    """
    def find(batches):
        for batch in batches:
            hashes, rows = [], []
            for row, text in zip(batch["row"], batch["text"]):
                at, short = chosen_windows(word_hashes(text.encode("utf-8", "replace").split()), length)
                if len(at):
                    own = short[np.unique(at)]
                    hashes.append(own)
                    rows.append(np.full(len(own), row, np.int64))
            if not hashes:
                continue
            hashes, rows = np.concatenate(hashes), np.concatenate(rows)
            order = np.argsort(hashes, kind="stable")
            hashes, rows = hashes[order], rows[order]
            first = np.r_[True, hashes[1:] != hashes[:-1]]
            repeated = ~first | np.r_[~first[1:], False]
            known = pd.DataFrame({"row": rows[repeated], "hash": signed(hashes[repeated])}).drop_duplicates()
            yield pd.concat([pd.DataFrame({"row": rows[first], "hash": signed(hashes[first]), "known": False}),
                             known.assign(known=True)])
    return find


def check_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """32 more bits for every window, so that two windows of a huge corpus don't count as equal by chance."""
    return (window_hashes(mixed(words), length) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def long_windows(length: int):
    """The long windows around repeated short ones, as rows (row, doc_id, key, check, start, last).

    Only the first of each kind in a batch has to meet its like: its hash is the key,
    and ``last`` is null.  The others are known to repeat: their row is the key,
    ``check`` is null, and one row stands for all that start from ``start`` to ``last``.
    Rows come in the order of the texts, which compresses best.
    """
    def find(batches):
        for batch in batches:
            hashes, checks, owner, starts = [], [], [], []
            for i, (text, repeated) in enumerate(zip(batch["text"], batch["repeated"])):
                own = word_hashes(text.encode("utf-8", "replace").split())
                at, short = chosen_windows(own, length)
                here = np.flatnonzero(np.isin(signed(short), np.asarray(repeated, np.int64))[at])
                hashes.append(window_hashes(own, length)[here])
                checks.append(check_hashes(own, length)[here])
                owner.append(np.full(len(here), i))
                starts.append(here)
            if not hashes:
                continue
            hashes, checks, owner, starts = map(np.concatenate, (hashes, checks, owner, starts))
            # Documents count in the order of their ids, null last.
            place = np.empty(len(batch), np.int64)
            batch = batch.reset_index(drop=True)
            place[batch.sort_values(["doc_id", "row"], na_position="last").index] = np.arange(len(batch))
            order = np.lexsort((starts, place[owner], checks, hashes))
            hashes, checks = hashes[order], checks[order]
            first = np.ones(len(order), bool)
            first[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
            ids = batch[["row", "doc_id"]]
            back = np.argsort(order)
            hashes, checks, first = hashes[back], checks[back], first[back]
            yield ids.take(owner[first]).assign(key=signed(hashes[first]), check=checks[first], start=starts[first],
                                                last=None)
            owner, starts = owner[~first], starts[~first]
            if len(owner):
                cut = np.flatnonzero((np.diff(owner) != 0) | (np.diff(starts) != 1))
                begin, end = np.r_[0, cut + 1], np.r_[cut, len(owner) - 1]
                known = ids.take(owner[begin])
                yield known.assign(key=known["row"], check=None, start=starts[begin], last=starts[end])
    return find


def without_repeats(length: int):
    """Take the words of repeated windows, which start from ``starts`` to ``lasts``, out of the documents."""
    def finish(batches):
        for batch in batches:
            sizes, removed, digests = [], [], []
            for text, starts, lasts in zip(batch["text"], batch["starts"], batch["lasts"]):
                words = text.encode("utf-8", "replace").split()
                sizes.append(len(words))
                if starts is not None:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, np.asarray(starts, np.int64), 1)
                    np.add.at(edges, np.asarray(lasts, np.int64) + length, -1)
                    words = [w for w, windows in zip(words, np.cumsum(edges).tolist()) if not windows]
                removed.append(sizes[-1] - len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": sizes, "n_removed": removed,
                                "kept_sha256": digests})
    return finish


def bucketed_texts(docs: DataFrame) -> DataFrame:
    """Row number, doc_id and text, stored in buckets by row number.

    The texts move once, here.  What is found out about a row later is sent to its
    bucket, and the numbers stay the same however often the table is read.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir(spark, "texts")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    (docs.select(row_number(), "doc_id", whole_text("text").alias("text")).repartition(buckets, "row")
     .write.bucketBy(buckets, "row").saveAsTable(table, format="parquet", path=path, compression="zstd"))
    texts = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only its name: the files are outside the warehouse
    return texts


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """One row per document: its words, and how many lie in windows that occur earlier.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, n_words, n_removed and kept_sha256, the digest of the words that
    stay, joined by spaces.  A window of ``length`` words is removed if the same
    words also start in a document with a smaller id or earlier in the same one.
    Null ids come last; rows with equal ids count in the order they are read.
    Null and short texts lose nothing; an empty table gives an empty result.
    """
    kind = dict(docs.dtypes)["doc_id"]
    texts = bucketed_texts(docs)
    short = texts.select("row", "text").mapInPandas(candidates(length), "row long, hash long, known boolean")
    # Known repeats only have to reach their document, so they spread by row.
    meeting = Window.partitionBy(F.when(F.col("known"), F.col("row")).otherwise(F.col("hash")), "known").orderBy("hash")
    repeated = (short.withColumn("alone", F.lag("row").over(meeting).isNull() & F.lead("row").over(meeting).isNull())
                .where("known or not alone").groupBy("row").agg(F.collect_set("hash").alias("repeated")))
    windows = texts.join(repeated, "row").mapInPandas(
        long_windows(length), f"row long, doc_id {kind}, key long, check int, start int, last int")
    order = Window.partitionBy("key", "check").orderBy(F.col("doc_id").asc_nulls_last(), "row", "start")
    removed = (windows.withColumn("earlier", F.lag("row").over(order)).where("last is not null or earlier is not null")
               .groupBy("row").agg(F.collect_list("start").alias("starts"),
                                   F.collect_list(F.coalesce("last", "start")).alias("lasts")))
    return texts.join(removed, "row", "left").mapInPandas(
        without_repeats(length), f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string")
