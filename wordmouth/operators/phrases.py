"""Collocation phrases: scoring adjacent token pairs and merging accepted ones.

Scores follow the usual count-based collocation rule.  With n(a) the count of
token a and n(a b) the count of the adjacent pair within documents (pairs
never span documents), and W the number of distinct tokens plus distinct
pairs of the corpus, ``score = (n(a b) - min_count) / (n(a) n(b)) * W``.  A
pair is accepted when its score exceeds the threshold.

Scoring is grouped by a corpus key (for example the arrival hour, when
phrases are fitted per batch), so one job fits every corpus at once.  Counts
are aggregates with map-side combining.

Merging runs per document without any shuffle once the accepted pairs are
known: each document is joined to its corpus's list of accepted pairs (a
broadcast while the list stays small), each position is flagged when it and
the next token form an accepted pair, and the leftmost-wins rule is resolved
on the flag string: in a run of consecutive flags only every second position
starts a phrase.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmouth.session import work_dir

MIN_COUNT = 10
THRESHOLD = 100.0
# Accepted pairs are broadcast to the documents while their total stays under this.
BROADCAST_PAIRS_LIMIT = 1_000_000
SEP = " "
PAIRS_PER_BUCKET = 4


def _pairs(tokens: Column) -> Column:
    n = F.size(tokens)
    pairs = F.transform(F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))),
                        lambda a, i: F.struct(a.alias("w1"), F.get(tokens, i + 1).alias("w2")))
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<struct<w1:string,w2:string>>"))


def phrase_scores(docs: DataFrame, tokens: str, keys: list[str] | None = None,
                  min_count: int = MIN_COUNT, threshold: float = THRESHOLD) -> DataFrame:
    """Every adjacent pair of each corpus with its count, score and acceptance.

    ``keys`` name the corpus of each document (none: one corpus).  Every token is
    counted with the one after it.  The counts are stored, and those of single
    tokens and the corpus sizes are added up from them, so the documents are read
    and shuffled once.
    """
    if not keys:
        one = phrase_scores(docs.withColumn("_corpus", F.lit(0)), tokens, ["_corpus"], min_count, threshold)
        return one.drop("_corpus")
    toks = F.col(tokens)
    # Each token with its successor, the last one of a document with null.
    units = docs.select(*keys, F.inline(F.arrays_zip(toks.alias("w1"), F.slice(toks, F.lit(2), F.size(toks)).alias("w2"))))
    counts = units.toDF(*keys, "w1", "w2").groupBy(*keys, "w1", "w2").agg(F.count(F.lit(1)).alias("n")).persist(
        StorageLevel.MEMORY_AND_DISK)
    word_n = counts.groupBy(*keys, F.col("w1").alias("w")).agg(
        F.sum("n").alias("n"), F.count("w2").alias("followers"))
    pairs = counts.where(F.col("w2").isNotNull())
    sizes = word_n.groupBy(*keys).agg(F.count(F.lit(1)).alias("_words"), F.sum("followers").alias("_pairs"))
    with_w = pairs.join(sizes, keys)
    a = word_n.select(*keys, F.col("w").alias("w1"), F.col("n").alias("n1"))
    b = word_n.select(*keys, F.col("w").alias("w2"), F.col("n").alias("n2"))
    scored = with_w.join(a, keys + ["w1"]).join(b, keys + ["w2"])
    vocab = F.col("_words") + F.col("_pairs")
    score = (F.col("n") - F.lit(min_count)) / (F.col("n1") * F.col("n2")) * vocab
    return scored.select(*keys, "w1", "w2", "n", score.cast("double").alias("score")).withColumn(
        "accepted", F.col("score") > F.lit(threshold))


def phrase_drift(scores: DataFrame, hours: DataFrame, key: str = "batch_ts") -> DataFrame:
    """Accepted pairs that appear or vanish from one hour's phrase table to the next.

    ``scores`` holds hourly phrase scores (``key``, w1, w2, accepted) and
    ``hours`` the hours that had documents.  Each such hour is compared with
    the calendar hour before it: a pair accepted now but not then 'appeared',
    one accepted then but not now 'vanished'.  Both sides shuffle on
    (hour, pair), so no hour's table is gathered in one place.
    """
    acc = scores.where(F.col("accepted")).select(key, "w1", "w2")
    now = acc.withColumn("_now", F.lit(True))
    before = acc.select((F.col(key) + F.expr("INTERVAL 1 HOUR")).alias(key), "w1", "w2").withColumn(
        "_before", F.lit(True))
    both = now.join(before, [key, "w1", "w2"], "full").join(hours.select(key).distinct(), key, "left_semi")
    change = (F.when(F.col("_now") & F.col("_before").isNull(), F.lit("appeared"))
              .when(F.col("_before") & F.col("_now").isNull(), F.lit("vanished")))
    return both.select(key, "w1", "w2", change.alias("change")).where(F.col("change").isNotNull())


def _bucket_of(pair: Column, buckets: Column) -> Column:
    return F.pmod(F.xxhash64(pair), F.greatest(buckets, F.lit(1)))


def accepted_pairs(scores: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Accepted pairs of each corpus as a hash table: one row per corpus key.

    ``_phrases`` is an array of buckets; bucket ``b`` holds the accepted 'a b'
    strings whose hash falls in it, with about ``PAIRS_PER_BUCKET`` per bucket,
    so a lookup compares a handful of strings whatever the number of pairs.
    The table is built with aggregates; every bucket index is present.
    """
    if not keys:
        table = accepted_pairs(scores.withColumn("_corpus", F.lit(0)), ["_corpus"])
        return table.drop("_corpus")
    acc = scores.where(F.col("accepted")).select(*keys, F.concat_ws(SEP, "w1", "w2").alias("pair"))
    sizes = acc.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_buckets", F.greatest(F.lit(1), F.ceil(F.col("_n") / PAIRS_PER_BUCKET)).cast("int"))
    placed = acc.join(sizes, keys).withColumn("_b", _bucket_of(F.col("pair"), F.col("_buckets")).cast("int"))
    filled = placed.groupBy(*keys, "_b").agg(F.collect_list("pair").alias("pairs"))
    slots = sizes.select(*keys, F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_b"))
    table = slots.join(filled, keys + ["_b"], "left").withColumn(
        "pairs", F.coalesce(F.col("pairs"), F.array().cast("array<string>")))
    grouped = table.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_b", "pairs"))).alias("_slots"))
    return grouped.select(*keys, F.transform("_slots", lambda x: x.getField("pairs")).alias("_phrases"))


def _is_accepted(pair: Column, table: Column) -> Column:
    n = F.size(table)
    bucket = F.get(table, _bucket_of(pair, n).cast("int"))
    return F.coalesce(F.array_contains(bucket, pair), F.lit(False))


def phrase_starts(tokens: Column, phrases: Column) -> Column:
    """One character per token: 'S' where an accepted phrase starts (the token
    after it is absorbed), 'K' or '0' elsewhere; the leftmost pair wins an overlap.

    ``phrases`` is a table from :func:`accepted_pairs` (null: nothing accepted).
    """
    toks = tokens
    n = F.size(toks)
    table = F.coalesce(phrases, F.array().cast("array<array<string>>"))
    flags = F.transform(toks, lambda t, i: F.when(
        (i < n - 1) & _is_accepted(F.concat_ws(SEP, t, F.get(toks, i + 1)), table), F.lit("1")).otherwise(
        F.lit("0")))
    # In every run of consecutive flags, positions 0, 2, 4... of the run start a phrase.
    return F.regexp_replace(F.regexp_replace(F.array_join(flags, ""), "11", "SK"), "1", "S")


def merge_at_starts(tokens: Column, starts: Column) -> Column:
    """Join each phrase start with the next token and drop the token it absorbed.

    ``starts`` should be a column computed beforehand (see :func:`phrase_starts`),
    so that every position reads it without recomputing it.
    """
    merged = F.transform(tokens, lambda t, i: F.when(
        F.substring(starts, i + 1, 1) == "S", F.concat(t, F.lit("_"), F.get(tokens, i + 1))).when(
        (i > 0) & (F.substring(starts, i, 1) == "S"), F.lit(None)).otherwise(t))
    return F.filter(merged, lambda t: t.isNotNull())


def merge_tokens_in(df: DataFrame, tokens: str, phrases: Column, out: str) -> DataFrame:
    """``df`` with ``out`` holding ``tokens`` after phrase merging."""
    with_starts = df.withColumn("_starts", phrase_starts(F.col(tokens), phrases))
    return with_starts.withColumn(out, merge_at_starts(F.col(tokens), F.col("_starts"))).drop("_starts")


def pair_table(pairs: list[tuple[str, str]]) -> Column:
    """A literal lookup table for a small, fixed list of accepted pairs."""
    strings = [f"{a}{SEP}{b}" for a, b in pairs]
    arr = F.array(*[F.lit(x) for x in strings]) if strings else F.array().cast("array<string>")
    return F.array(arr)


def merge_phrases(docs: DataFrame, tokens: str, scores: DataFrame, keys: list[str] | None = None,
                  out: str | None = None) -> DataFrame:
    """Documents with ``out`` (default: ``tokens``) holding the merged tokens.

    While the accepted pairs of all corpora stay under
    ``BROADCAST_PAIRS_LIMIT`` they are broadcast as per-corpus hash tables.
    Beyond that no corpus's pairs are gathered in one place: every adjacent
    pair of every document is semi-joined to the accepted pairs (a shuffle on
    the pair, where adaptive execution splits hot pairs), and the accepted
    positions, at most one per token, go back to their document.
    """
    out = out or tokens
    keys = keys or []
    accepted = scores.where(F.col("accepted")).select(*keys, "w1", "w2").persist(StorageLevel.MEMORY_AND_DISK)
    if accepted.count() > BROADCAST_PAIRS_LIMIT:
        return _merge_by_join(docs, tokens, accepted, keys, out)
    if not keys:
        docs = docs.withColumn("_corpus", F.lit(0))
        accepted = accepted.withColumn("_corpus", F.lit(0))
        keys = ["_corpus"]
    phrases = F.broadcast(accepted_pairs(accepted.withColumn("accepted", F.lit(True)), keys))
    joined = docs.join(phrases, keys, "left")
    merged = merge_tokens_in(joined, tokens, F.col("_phrases"), out).drop("_phrases")
    return merged.drop("_corpus") if "_corpus" in merged.columns else merged


def _merge_by_join(docs: DataFrame, tokens: str, accepted: DataFrame, keys: list[str], out: str) -> DataFrame:
    # Checkpointing pins the document ids, so a recomputed partition after a
    # lost executor cannot renumber its documents.
    work_dir(docs.sparkSession)
    numbered = docs.withColumn("_doc", F.monotonically_increasing_id()).checkpoint()
    positions = numbered.select(*keys, "_doc", F.posexplode(_pairs(F.col(tokens))).alias("_pos", "_pair"))
    pairs = positions.select(*keys, "_doc", "_pos", F.col("_pair.w1").alias("w1"), F.col("_pair.w2").alias("w2"))
    hits = pairs.join(accepted, keys + ["w1", "w2"], "left_semi")
    per_doc = hits.groupBy("_doc").agg(F.collect_set("_pos").alias("_hits"))
    joined = numbered.join(per_doc, "_doc", "left")
    toks = F.col(tokens)
    flags = F.transform(toks, lambda t, i: F.when(F.coalesce(F.array_contains(F.col("_hits"), i), F.lit(False)),
                                                  F.lit("1")).otherwise(F.lit("0")))
    starts = F.regexp_replace(F.regexp_replace(F.array_join(flags, ""), "11", "SK"), "1", "S")
    with_starts = joined.withColumn("_starts", starts)
    return with_starts.withColumn(out, merge_at_starts(toks, F.col("_starts"))).drop("_starts", "_hits", "_doc")
