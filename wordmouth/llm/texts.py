"""What the document operators share: words, labelled samples and stored tables.

A word is a run of characters other than the six ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return).  ``bytes.split()`` cuts at
exactly these, so Python code splits the UTF-8 bytes of a text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmouth.session import work_dir

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared checkpoint folder.

    Row numbers and partition ids read from the result stay the same however
    often it is read, also after an executor is lost.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of the documents no model learns from; a null id counts as held out."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    learn_from: Column | None = None) -> DataFrame:
    """At most ``rows`` labelled documents as (text, label), chosen by a hash of their id.

    Ids with a null label or with differing labels are left out.  The chosen
    ids are bounded by ``rows``, so they are broadcast to the documents.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if learn_from is not None:
        known = known.where(learn_from)
    known = (known.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_other"))
             .where("label = _other").drop("_other"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return (docs.select("doc_id", whole_text("text").alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def joined_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of sequences made of a left and a right part."""
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of ``length`` consecutive words, from their word hashes.

    Windows double in length until they cover ``length``, which may overlap.
    """
    if len(words) < length:
        return np.empty(0, np.uint64)
    out, size = words, 1
    while size < length:
        step = min(size, length - size)
        out = joined_hashes(out[:len(out) - step], out[step:])
        size += step
    return out


def row_number() -> Column:
    """A number for each row.

    It depends on how a scan is split, which may change from job to job: store
    the rows with their numbers before anything is joined on them.
    """
    return F.monotonically_increasing_id().alias("row")


def numbered(docs: DataFrame) -> DataFrame:
    """Row number, doc_id and text, stored so that a row keeps its number."""
    return written(docs.select(row_number(), "doc_id", whole_text("text").alias("text")))


def numbered_documents(docs: DataFrame) -> DataFrame:
    """Row number and ``document``, a struct of all columns, stored so that a row keeps its number."""
    return written(docs.select(row_number(), F.struct("*").alias("document")))


def chosen_rows(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """The columns of numbered documents, each row as often as ``rows`` (row, times) says."""
    return (documents.join(rows.where("times > 0").select("row", "times"), "row")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("document.*"))


def written(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as a Parquet table in the shared checkpoint folder: smaller than a checkpoint."""
    path = work_dir(df.sparkSession, "table")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
