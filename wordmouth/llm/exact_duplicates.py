"""Exact duplicates by a tree of merged digest runs.

Every input partition reduces its documents to a run with one entry per
distinct text: the digest, the smallest document and the number of copies.
Runs then merge in rounds, ``ways`` neighbours at a time, until one run is
left.  Each merge keeps the smallest document of equal digests, so a group of
copies never travels as more than one row per run, however large it is.  A run
is a key, not a task: every merge is spread over all tasks by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmouth.llm.texts import BLANKS, chosen_rows, numbered_documents, row_number, stored, whole_text


def normalised(text: Column | str) -> Column:
    """The text with every run of blanks replaced by one space; null is empty."""
    return F.regexp_replace(whole_text(text), BLANKS, " ")


def merge_runs(runs: DataFrame, ways: int) -> DataFrame:
    """Merge each ``ways`` neighbouring runs, keeping the smallest document per digest."""
    return (runs.groupBy(F.expr(f"run div {ways}").alias("run"), "digest", "n_bytes")
            .agg(F.min("first").alias("first"), F.sum("copies").alias("copies")))


def mark_duplicates(docs: DataFrame, ways: int = 8) -> DataFrame:
    """One row per document, with its row number: which copy of its text stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns row,
    doc_id, keep_id, group_size, kept, text_sha256.  Texts are equal when their
    SHA-256 and their length agree after blanks are normalised; null counts as
    empty.  The smallest doc_id stays, null ids come last, and of rows with the
    same id exactly one stays.  An empty table gives an empty result.
    """
    return mark_rows(docs.select(row_number(), "doc_id", "text"), ways)


def mark_rows(numbered: DataFrame, ways: int = 8) -> DataFrame:
    """``mark_duplicates`` for documents that have a row number."""
    rows = stored(
        numbered.select("row", "doc_id", normalised("text").alias("text"))
        .select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"),
                F.octet_length("text").alias("n_bytes"),
                F.spark_partition_id().cast("long").alias("run"), "row"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    runs = rows.groupBy("run", "digest", "n_bytes").agg(F.min(order).alias("first"),
                                                         F.count("*").alias("copies"))
    left = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        runs = merge_runs(runs, ways)
        left = -(-left // ways)
    kept = runs.select("digest", "n_bytes", "copies", F.col("first.doc_id").alias("keep_id"),
                       F.col("first.row").alias("kept_row"))
    return (rows.join(kept, ["digest", "n_bytes"])
            .select("row", "doc_id", "keep_id", F.col("copies").alias("group_size"),
                    (F.col("row") == F.col("kept_row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text."""
    documents = numbered_documents(docs)
    marked = mark_rows(documents.select("row", "document.doc_id", "document.text"))
    return chosen_rows(documents, marked.select("row", F.col("kept").cast("int").alias("times")))
