"""Dense, stable term ids.

Ids go to terms in order of the first document that holds them; within one
document new terms take ids in ascending code-point order.  The first
document of each term is an aggregate (``min`` of the document order key per
term, map-side combined), and the dense numbering of the terms uses the
range-partitioned ordinal, never a single-partition window.  Extending a
vocabulary keeps every old id and numbers only unseen terms after the old size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmouth.operators.ordinal import with_ordinal


def first_appearance(docs: DataFrame, tokens: str, order: list[str]) -> DataFrame:
    """(term, first) where ``first`` is the order key of the first document holding it."""
    key = F.struct(*[F.col(c) for c in order])
    terms = docs.select(key.alias("_doc"), F.explode(F.array_distinct(F.col(tokens))).alias("term"))
    return terms.where(F.col("term").isNotNull()).groupBy("term").agg(F.min("_doc").alias("first"))


def build_vocabulary(docs: DataFrame, tokens: str, order: list[str], offset: int = 0) -> DataFrame:
    """(term_id, term) for every term of ``docs``, numbered from ``offset``."""
    firsts = first_appearance(docs, tokens, order)
    numbered = with_ordinal(firsts, ["first", "term"], "_ord")
    return numbered.select((F.col("_ord") + F.lit(offset)).cast("int").alias("term_id"), "term")


def extend_vocabulary(old: DataFrame, docs: DataFrame, tokens: str, order: list[str]) -> DataFrame:
    """Old (term_id, term) plus unseen terms of ``docs``, with is_new, old_size and new_size."""
    old_size = old.count()
    firsts = first_appearance(docs, tokens, order)
    fresh = firsts.join(old.select("term"), "term", "left_anti")
    numbered = with_ordinal(fresh, ["first", "term"], "_ord").select(
        (F.col("_ord") + F.lit(old_size)).cast("int").alias("term_id"), "term", F.lit(True).alias("is_new"))
    both = old.select(F.col("term_id").cast("int"), "term", F.lit(False).alias("is_new")).unionByName(numbered)
    both = both.persist()
    new_size = both.count()
    return both.withColumns({"old_size": F.lit(old_size).cast("int"), "new_size": F.lit(new_size).cast("int")})


def bag_of_words(docs: DataFrame, key: str, tokens: str, vocab: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, keep..., bow, length): counts of each known term, sorted by term_id; empty when none.

    Tokens are joined to the vocabulary and counted per (document, term), then
    gathered per document; documents without known terms come back through a
    left join with an empty array.
    """
    toks = docs.select(key, F.explode(F.col(tokens)).alias("term"))
    known = toks.join(vocab.select("term", "term_id"), "term")
    counts = known.groupBy(key, "term_id").agg(F.count(F.lit(1)).alias("n"))
    per_doc = counts.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("term_id").cast("int").alias("term_id"), "n"))).alias("bow"),
        F.sum("n").alias("length"))
    empty = F.array().cast("array<struct<term_id:int,n:bigint>>")
    out = docs.select(key, *keep).join(per_doc, key, "left")
    return out.select(key, *keep, F.coalesce(F.col("bow"), empty).alias("bow"),
                      F.coalesce(F.col("length"), F.lit(0)).cast("bigint").alias("length"))


