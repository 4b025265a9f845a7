"""Jobs over stored topic models and the monthly topic-ready posts.

Stage rows of past hours hold their token lists in printed form; they are
parsed back into arrays here.  The stored production model is read by
version; its vocabulary is fixed for labelling and only extended for
retraining.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmouth.functions.token_lists import parse_token_list
from wordmouth.operators import coherence as C
from wordmouth.operators import lda
from wordmouth.operators.dedupe import first_copy
from wordmouth.operators.vocabulary import bag_of_words as bow_of
from wordmouth.operators.vocabulary import build_vocabulary, extend_vocabulary
from wordmouth.sources.tables import read_table

PRODUCTION = "prod-2026-02"
CANDIDATE = "cand-2026-03"
DEFAULT_AS_OF = "2026-04-15T00:00:00+00:00"
DEFAULT_ETA = 0.001
DOC_ORDER = ["batch_date", "batch_hour", "tweet_id"]


# ---- monthly documents -------------------------------------------------------

def month_bounds(as_of: str = DEFAULT_AS_OF) -> tuple[str, str]:
    """First day of the month holding ``as_of`` minus one hour, and of the next month."""
    t = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    t = t.astimezone(timezone.utc) - timedelta(hours=1)
    start = t.date().replace(day=1)
    nxt = (start.replace(year=start.year + 1, month=1) if start.month == 12
           else start.replace(month=start.month + 1))
    return start.isoformat(), nxt.isoformat()


def month_rows(stage: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Topic-ready rows whose batch date lies in the month (a partition filter)."""
    start, end = month_bounds(as_of)
    return stage.where((F.col("batch_date") >= F.lit(start).cast("date"))
                       & (F.col("batch_date") < F.lit(end).cast("date")))


def monthly_window(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return month_rows(read_table(spark, folder, "topic_ready_rows"), as_of)


def training_docs(stage: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct monthly rows with parsed tokens and id, user, text and tokens present."""
    rows = month_rows(stage, as_of).distinct()  # the distinct also spreads the rows over the cluster
    parsed = rows.withColumn("processed_tokens", parse_token_list(F.col("processed_tokens")))
    return parsed.na.drop(subset=["tweet_id", "user_id", "text", "processed_tokens"])


def training_rows(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    docs = training_docs(read_table(spark, folder, "topic_ready_rows"), as_of)
    return docs.select("tweet_id", "user_id", "text", "processed_tokens")


def one_per_post(docs: DataFrame) -> DataFrame:
    """One document per tweet_id: the row of its earliest batch."""
    cols = ["tweet_id", "batch_date", "batch_hour", "user_id", "text", "processed_tokens"]
    return first_copy(docs.select(*cols), ["tweet_id"], ["batch_date", "batch_hour"])


def _monthly_posts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return one_per_post(training_docs(read_table(spark, folder, "topic_ready_rows"), as_of))


def token_list_import(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct printed token list of the stage rows with its parsed array."""
    stage = read_table(spark, folder, "topic_ready_rows")
    lists = stage.select("processed_tokens").where(F.col("processed_tokens").isNotNull()).distinct()
    return lists.select("processed_tokens", parse_token_list(F.col("processed_tokens")).alias("tokens"))


# ---- vocabularies -----------------------------------------------------------

def model_vocabulary(topic_model: DataFrame, version: str) -> DataFrame:
    return topic_model.where(F.col("version") == version).select("term_id", "term").distinct()


def vocabulary_build(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    docs = training_docs(read_table(spark, folder, "topic_ready_rows"), as_of)
    return build_vocabulary(docs, "processed_tokens", DOC_ORDER)


def vocabulary_extend(spark: SparkSession, folder: str, version: str = PRODUCTION,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    old = model_vocabulary(read_table(spark, folder, "topic_model"), version)
    docs = training_docs(read_table(spark, folder, "topic_ready_rows"), as_of)
    return extend_vocabulary(old, docs, "processed_tokens", DOC_ORDER)


def bag_of_words(spark: SparkSession, folder: str, version: str = PRODUCTION,
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    vocab = model_vocabulary(read_table(spark, folder, "topic_model"), version)
    return bow_of(_monthly_posts(spark, folder, as_of), "tweet_id", "processed_tokens", vocab)


# ---- stored model tables ----------------------------------------------------

def top_terms(topic_model: DataFrame, version: str, n: int = C.TOP_N) -> DataFrame:
    rows = lda.model_rows(topic_model, version)
    lead = C.leading_terms(rows.select("topic", "term_id", "weight"), n=n)
    return lead.join(rows.select("topic", "term_id", "term"), ["topic", "term_id"]).select(
        "topic", "rank", "term_id", "term", "probability")


def topic_top_terms(spark: SparkSession, folder: str, version: str = PRODUCTION) -> DataFrame:
    return top_terms(read_table(spark, folder, "topic_model"), version)


def build_prior(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Word prior from model weights: p + 0.10 for ranks 1-10, p + 0.05 for 11-20, else 0.001."""
    keys = keys or []
    lead = C.leading_terms(rows.select(*keys, "topic", "term_id", "weight"), keys)
    cells = rows.select(*keys, "topic", "term_id").join(lead, keys + ["topic", "term_id"], "left")
    eta = (F.when(F.col("rank") <= 10, F.col("probability") + 0.10)
           .when(F.col("rank") <= 20, F.col("probability") + 0.05)
           .otherwise(F.lit(DEFAULT_ETA)))
    return cells.select(*keys, "topic", "term_id", eta.alias("eta"))


def prior_build(spark: SparkSession, folder: str, version: str = PRODUCTION) -> DataFrame:
    return build_prior(lda.model_rows(read_table(spark, folder, "topic_model"), version))


def kept_topics(k: int, drops: list[int]) -> list[int]:
    """Original ids left after removing each id of ``drops`` from the current numbering."""
    current = list(range(k))
    for d in drops:
        if 0 <= d < len(current):
            current.pop(d)
    return current


def drop_topics(prior: DataFrame, drops: list[int]) -> DataFrame:
    """Remove topics one after another and renumber the rest 0.. without gaps."""
    spark = prior.sparkSession
    k = prior.agg(F.max("topic")).first()[0] + 1
    kept = kept_topics(k, drops)
    mapping = spark.createDataFrame([(new, old) for new, old in enumerate(kept)], "topic int, original_topic int")
    return prior.withColumnRenamed("topic", "original_topic").join(F.broadcast(mapping), "original_topic").select(
        "topic", "original_topic", "term_id", "eta")


def prior_drop_topics(spark: SparkSession, folder: str, drops: list[int] | None = None) -> DataFrame:
    drops = [3, 3] if drops is None else drops
    return drop_topics(prior_build(spark, folder, PRODUCTION), drops)


def resize_prior(prior: DataFrame, old_k: int, old_v: int, new_k: int, new_v: int) -> DataFrame:
    """Every cell of new_k x new_v: old cells keep eta, new topics and terms get 0.001.

    The cells are generated with a distributed range, not a cross join.
    """
    if new_k < old_k or new_v < old_v:
        raise ValueError(f"cannot shrink a {old_k}x{old_v} prior to {new_k}x{new_v}")
    spark = prior.sparkSession
    cells = spark.range(new_k * new_v).select(
        (F.col("id") / new_v).cast("int").alias("topic"), (F.col("id") % new_v).cast("int").alias("term_id"))
    old = prior.select(F.col("topic").cast("int"), F.col("term_id").cast("int"), "eta")
    return cells.join(old, ["topic", "term_id"], "left").select(
        "topic", "term_id", F.coalesce(F.col("eta"), F.lit(DEFAULT_ETA)).alias("eta"))


def stored_prior(topic_model: DataFrame, version: str) -> DataFrame:
    rows = lda.model_rows(topic_model, version)
    return rows.select("topic", "term_id", F.coalesce(F.col("eta"), F.lit(DEFAULT_ETA)).alias("eta"))


def prior_resize(spark: SparkSession, folder: str, new_k: int = 14, version: str = PRODUCTION,
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    tm = read_table(spark, folder, "topic_model")
    prior = stored_prior(tm, version)
    shape = prior.agg(F.max("topic"), F.max("term_id")).first()
    vocab = vocabulary_extend(spark, folder, version, as_of)
    new_v = vocab.select("new_size").first()[0]
    return resize_prior(prior, shape[0] + 1, shape[1] + 1, new_k, new_v)


def normalised(topic_model: DataFrame, version: str) -> DataFrame:
    rows = lda.model_rows(topic_model, version)
    p = F.col("weight") / F.sum("weight").over(Window.partitionBy("topic"))
    return rows.select("topic", "term_id", "term", p.alias("p"))


def topic_distances(topic_model: DataFrame, version: str) -> DataFrame:
    """Jensen-Shannon divergence of every pair of topics (natural logs).

    A self-join on term_id pairs the topics of each term (at most topics^2
    rows per term); the divergence is then a sum per topic pair.
    """
    p = normalised(topic_model, version)
    a = p.select(F.col("topic").alias("topic_a"), "term_id", F.col("p").alias("pa"))
    b = p.select(F.col("topic").alias("topic_b"), "term_id", F.col("p").alias("pb"))
    pairs = a.join(b, "term_id").where(F.col("topic_a") < F.col("topic_b"))
    m = (F.col("pa") + F.col("pb")) / 2

    def kl_term(x):
        return F.when(x > 0, x * F.log(x / m)).otherwise(F.lit(0.0))

    return pairs.groupBy("topic_a", "topic_b").agg(
        (0.5 * F.sum(kl_term(F.col("pa"))) + 0.5 * F.sum(kl_term(F.col("pb")))).alias("jsd"))


def topic_distance(spark: SparkSession, folder: str, version: str = PRODUCTION) -> DataFrame:
    return topic_distances(read_table(spark, folder, "topic_model"), version)


def matched_topics(topic_model: DataFrame, base: str, other: str) -> DataFrame:
    """(other_topic, base_topic, overlap): each topic of ``other`` with its closest topic of ``base``.

    Closeness is the overlap sum_w sqrt(p(w) q(w)) of the two term
    distributions (1 for equal ones, 0 for disjoint ones), terms matched by
    name since the two versions number their terms differently.  Ties go to
    the lower base topic; a topic sharing no term with ``base`` has no match.
    """
    a = normalised(topic_model, base).select(F.col("topic").alias("base_topic"), "term", F.col("p").alias("pa"))
    b = normalised(topic_model, other).select(F.col("topic").alias("other_topic"), "term", F.col("p").alias("pb"))
    overlap = a.join(b, "term").groupBy("other_topic", "base_topic").agg(
        F.sum(F.sqrt(F.col("pa") * F.col("pb"))).alias("overlap"))
    w = Window.partitionBy("other_topic").orderBy(F.desc("overlap"), F.asc("base_topic"))
    return overlap.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def label_stability(spark: SparkSession, folder: str, base: str = PRODUCTION, other: str = CANDIDATE,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How many monthly posts would change leading topic if ``other`` replaced ``base``.

    Both models label the month's posts as the hourly labelling does (the
    likeliest topic with probability at least 0.1, else none).  The other
    model's topic is translated to its closest base topic before comparing;
    a post unlabelled by exactly one model counts as changed.  One row per
    base leading topic (null: unlabelled) and a total row (``is_total``).
    """
    tm = read_table(spark, folder, "topic_model")
    posts = _monthly_posts(spark, folder, as_of).select("tweet_id", "processed_tokens").persist(
        StorageLevel.MEMORY_AND_DISK)

    def leading(version: str, name: str) -> DataFrame:
        model = lda.load_model(tm, version)
        labelled = lda.infer_topics(posts, "processed_tokens", model, labels=True, places=1, dist=False)
        return labelled.select("tweet_id", F.col("top_1").alias(name))

    # One row per topic of the other model: a small, bounded side.
    matches = F.broadcast(matched_topics(tm, base, other).select(
        F.col("other_topic").alias("other_top"), F.col("base_topic").alias("matched")))
    both = leading(base, "base_top").join(leading(other, "other_top"), "tweet_id").join(
        matches, "other_top", "left")
    changed = ~F.col("base_top").eqNullSafe(F.col("matched"))
    out = both.rollup("base_top").agg(F.count(F.lit(1)).alias("posts"), F.count_if(changed).alias("changed"),
                                      F.grouping("base_top").alias("_g"))
    return out.select(F.lit(base).alias("base_version"), F.lit(other).alias("other_version"),
                      F.col("base_top").alias("topic"), (F.col("_g") == 1).alias("is_total"), "posts", "changed",
                      F.try_divide(F.col("changed"), F.col("posts")).alias("changed_share"))


# ---- inference over the monthly posts ---------------------------------------

def doc_topics(spark: SparkSession, folder: str, version: str = PRODUCTION,
               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly posts with their topic distribution and known-token length."""
    model = lda.load_model(read_table(spark, folder, "topic_model"), version)
    return lda.infer_topics(_monthly_posts(spark, folder, as_of), "processed_tokens", model, length=True)


def doc_topic_distribution(spark: SparkSession, folder: str, version: str = PRODUCTION,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return doc_topics(spark, folder, version, as_of).select("tweet_id", "dist")


def topic_shares(docs: DataFrame) -> DataFrame:
    """Share of all known tokens per topic: sum length * dist / sum length."""
    topics = docs.select("length", F.posexplode("dist").alias("topic", "p"))
    per = topics.groupBy("topic").agg(F.sum(F.col("length") * F.col("p")).alias("_w"))
    # A document's probabilities add up to one, so the topics' sums add up to all tokens.
    return per.select(F.col("topic").cast("int"), F.try_divide("_w", F.sum("_w").over(Window.partitionBy())).alias("share"))


def topic_prevalence(spark: SparkSession, folder: str, version: str = PRODUCTION,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return topic_shares(doc_topics(spark, folder, version, as_of))


def relevance(topic_model: DataFrame, version: str, shares: DataFrame, weight: float = 0.6) -> DataFrame:
    """Relevance of every term in every topic, with each term's saliency; ``shares`` are the topics' shares."""
    pwt = normalised(topic_model, version)
    pt = F.broadcast(shares.withColumnRenamed("share", "pt").persist())  # a row for each topic, used three times
    cells = pwt.join(pt, "topic")
    pw = cells.groupBy("term_id").agg(F.sum(F.col("p") * F.col("pt")).alias("pw"))
    cells = cells.join(pw, "term_id")
    ptw = F.col("p") * F.col("pt") / F.col("pw")
    sal = cells.groupBy("term_id").agg(
        (F.first("pw") * F.sum(F.when(ptw > 0, ptw * F.log(ptw / F.col("pt"))).otherwise(0.0))).alias("saliency"))
    rel = weight * F.log(F.col("p")) + (1 - weight) * F.log(F.col("p") / F.col("pw"))
    scored = cells.select("topic", "term_id", "term", rel.alias("relevance")).join(sal, "term_id")
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("relevance"), "term_id"))
    return scored.withColumn("rank", rank).select("topic", "term_id", "term", "relevance", "saliency", "rank")


def term_relevance(spark: SparkSession, folder: str, version: str = PRODUCTION,
                   as_of: str = DEFAULT_AS_OF, weight: float = 0.6) -> DataFrame:
    return relevance(read_table(spark, folder, "topic_model"), version, topic_prevalence(spark, folder, version, as_of),
                     weight)


def topic_top_documents(spark: SparkSession, folder: str, n: int = 19, version: str = PRODUCTION,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per topic, the ``n`` monthly posts with the highest probability of it."""
    docs = doc_topics(spark, folder, version, as_of)
    probs = docs.select("tweet_id", "text", F.posexplode("dist").alias("topic", "probability"))
    w = Window.partitionBy("topic").orderBy(F.desc("probability"), "tweet_id")
    ranked = probs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(F.col("topic").cast("int"), "rank", "tweet_id", "text", "probability")


def top_topics(spark: SparkSession, folder: str, places: int = 3) -> DataFrame:
    """Leading topics from integer stand-in distributions, judged exactly.

    For each post id, w[t] = ((id mod 9973) * (t + 3)) mod 31 + 1 over twelve
    topics; a topic is eligible when 10 w[t] >= sum w (p >= 0.1), and the
    eligible ones are taken by weight descending, ties to the lower topic.
    """
    ids = read_table(spark, folder, "raw_posts").select(
        F.col("tweet_id").try_cast("bigint").alias("tweet_id")).where(F.col("tweet_id").isNotNull()).distinct()
    k = 12
    base = F.pmod(F.col("tweet_id"), F.lit(9973))
    weights = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda t: F.struct(
        (F.pmod(base * (t + 3), F.lit(31)) + 1).alias("w"), t.alias("t")))
    return ids.withColumn("_w", weights).select("tweet_id", *top_columns(F.col("_w"), places))


def top_columns(weighted, places: int = 3):
    """top_1..top_n from an array of (w, t) structs with p = w / sum w and threshold 0.1."""
    total = F.aggregate(weighted, F.lit(0).cast("bigint"), lambda acc, x: acc + x.getField("w"))
    eligible = F.filter(weighted, lambda x: x.getField("w") * 10 >= total)
    ordered = F.array_sort(F.transform(eligible, lambda x: F.struct(
        (-x.getField("w")).alias("nw"), x.getField("t").alias("t"))))
    return [F.get(ordered, i).getField("t").cast("int").alias(f"top_{i + 1}") for i in range(places)]


# ---- coherence and report -----------------------------------------------------

# Most leading-term rows (models x topics x terms) scored in one coherence run.
LEADING_TERMS_LIMIT = 1_000_000


def model_coherence(docs: DataFrame, tokens: str, lead: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """C_v coherence per (keys..., topic) of the leading terms ``lead`` (keys, topic, term)."""
    keys = keys or []
    g = keys + ["topic"]
    rows = lead.select(*g, "term").limit(LEADING_TERMS_LIMIT + 1).collect()
    if len(rows) > LEADING_TERMS_LIMIT:
        raise ValueError("too many leading terms to score in one run")
    terms = sorted({r["term"] for r in rows})
    index = {t: i for i, t in enumerate(terms)}
    members: dict = {}
    for r in rows:
        members.setdefault(tuple(r[c] for c in g), []).append(index[r["term"]])
    spark = docs.sparkSession
    term_ids = spark.createDataFrame(list(index.items()), "term string, idx int")
    lead_idx = lead.join(F.broadcast(term_ids), "term").select(*keys, "topic", F.col("idx").alias("term"))
    counts = C.window_counts(docs, tokens, index, groups=list(members.values())).persist(
        StorageLevel.MEMORY_AND_DISK)
    return C.coherence(counts, lead_idx, keys)


def topic_coherence(spark: SparkSession, folder: str, version: str = PRODUCTION,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-topic C_v coherence of a stored model on the monthly posts, plus the model mean."""
    lead = top_terms(read_table(spark, folder, "topic_model"), version).select("topic", "term")
    docs = training_docs(read_table(spark, folder, "topic_ready_rows"), as_of)
    return C.with_model_mean(model_coherence(docs, "processed_tokens", lead))


def report(lead: DataFrame, coherence: DataFrame, version: str, k: int) -> DataFrame:
    """One row per topic: its leading terms as 'p*"term"' joined by ' + ', with its coherence."""
    entry = F.struct("rank", F.format_string('%.3f*"%s"', F.col("probability"), F.col("term")).alias("s"))
    per = lead.groupBy("topic").agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    terms = F.array_join(F.transform(F.col("_e"), lambda e: e.getField("s")), " + ")
    out = per.select("topic", terms.alias("terms")).join(
        coherence.where(F.col("topic").isNotNull()), "topic", "left")
    return out.select(F.lit(version).alias("version"), F.lit(k).alias("topics"), "topic", "terms", "coherence")


def topic_report(spark: SparkSession, folder: str, version: str = PRODUCTION,
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    tm = read_table(spark, folder, "topic_model")
    lead = top_terms(tm, version)
    k = lda.model_rows(tm, version).agg(F.max("topic")).first()[0] + 1
    return report(lead, topic_coherence(spark, folder, version, as_of), version, k)


def write_report(report_df: DataFrame, path: str) -> None:
    """Publish a report as a header CSV."""
    report_df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


# ---- bound and promotion ----------------------------------------------------

def likelihood_bound(spark: SparkSession, folder: str, version: str = PRODUCTION,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-word variational bound of a stored model on the monthly documents, and its perplexity."""
    from wordmouth.plans.training import encode_corpus

    tm = read_table(spark, folder, "topic_model")
    model = lda.load_model(tm, version)
    corpus = encode_corpus(_monthly_posts(spark, folder, as_of), "processed_tokens", model_vocabulary(tm, version),
                           DOC_ORDER).persist(StorageLevel.MEMORY_AND_DISK)
    bound = lda.likelihood_bound(corpus, model)
    rows = [(version, model.k, model.n_terms, float(bound), float(np.exp(-bound)))]
    return spark.createDataFrame(rows, "version string, topics int, terms int, per_word_bound double, "
                                       "perplexity double")


def check_complete(topic_model: DataFrame, version: str) -> DataFrame:
    """(version, topics, terms) when the version is complete, else an empty frame."""
    rows = topic_model.where(F.col("version") == version)
    stats = rows.agg(
        F.count_distinct("topic").alias("topics"), F.max("topic").alias("max_topic"), F.min("topic").alias("min_topic"),
        F.count_distinct("term_id").alias("terms"), F.max("term_id").alias("max_term"),
        F.min("term_id").alias("min_term"),
        F.count_distinct("topic", "term_id").alias("cells"),
        F.count_if(F.col("weight").isNull() | (F.col("weight") <= 0) | F.isnan("weight")
                   | (F.col("weight") == float("inf"))).alias("bad"),
    )
    ok = ((F.col("topics") > 0) & (F.col("min_topic") == 0) & (F.col("max_topic") == F.col("topics") - 1)
          & (F.col("min_term") == 0) & (F.col("max_term") == F.col("terms") - 1)
          & (F.col("cells") == F.col("topics") * F.col("terms")) & (F.col("bad") == 0))
    return stats.where(ok).select(F.lit(version).alias("version"), F.col("topics").cast("int"),
                                  F.col("terms").cast("int"))


def promote_model(spark: SparkSession, folder: str, version: str = CANDIDATE) -> DataFrame:
    """Validate a stored version for promotion; raises when it is incomplete."""
    checked = check_complete(read_table(spark, folder, "topic_model"), version).persist()
    if checked.isEmpty():
        raise ValueError(f"model version {version!r} is missing or incomplete")
    return checked


def promote(spark: SparkSession, topic_model: DataFrame, version: str, pointer_path: str) -> DataFrame:
    """Record ``version`` as the production model, only when it is complete.

    Promotions are appended, so a write that fails leaves the last one in force.
    """
    checked = check_complete(topic_model, version).persist()
    if checked.isEmpty():
        raise ValueError(f"model version {version!r} is missing or incomplete")
    checked.withColumn("promoted_at", F.current_timestamp()).coalesce(1).write.mode("append").json(pointer_path)
    return checked


def production_version(spark: SparkSession, pointer_path: str, default: str = PRODUCTION) -> str:
    """The version promoted last, or ``default`` when none was."""
    try:
        promotions = spark.read.schema("version string, promoted_at timestamp").json(pointer_path)
        row = promotions.agg(F.max_by("version", "promoted_at").alias("version")).first()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return default
    return row["version"] or default


# Reference SQL (DuckDB) for the stored-model queries above (default parameters).

_PROD_ROWS = """
prod AS (SELECT topic, term_id, first(term) AS term, first(weight) AS weight, first(eta) AS eta
         FROM topic_model WHERE version = 'prod-2026-02' GROUP BY topic, term_id),
prob AS (SELECT *, weight / sum(weight) OVER (PARTITION BY topic) AS probability FROM prod),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY probability DESC, term_id) AS rank FROM prob)
"""

LEADING_TERMS_PER_TOPIC_SQL = "WITH " + _PROD_ROWS + """
SELECT topic, rank, term_id, term, probability FROM ranked WHERE rank <= 20
"""

PRIOR_FROM_LEADING_TERMS_SQL = "WITH " + _PROD_ROWS + """
SELECT topic, term_id,
       CASE WHEN rank <= 10 THEN probability + 0.10 WHEN rank <= 20 THEN probability + 0.05 ELSE 0.001 END AS eta
FROM ranked
"""

PRIOR_WITHOUT_TOPICS_3_AND_4_SQL = "WITH " + _PROD_ROWS + """
SELECT CASE WHEN topic < 3 THEN topic ELSE topic - 2 END AS topic, topic AS original_topic, term_id,
       CASE WHEN rank <= 10 THEN probability + 0.10 WHEN rank <= 20 THEN probability + 0.05 ELSE 0.001 END AS eta
FROM ranked WHERE topic NOT IN (3, 4)
"""

TOPIC_PAIR_DIVERGENCE_SQL = "WITH " + _PROD_ROWS + """,
pairs AS (
  SELECT a.topic AS topic_a, b.topic AS topic_b, a.probability AS pa, b.probability AS pb,
         (a.probability + b.probability) / 2 AS m
  FROM prob a JOIN prob b ON a.term_id = b.term_id AND a.topic < b.topic)
SELECT topic_a, topic_b,
       0.5 * sum(CASE WHEN pa > 0 THEN pa * ln(pa / m) ELSE 0 END)
     + 0.5 * sum(CASE WHEN pb > 0 THEN pb * ln(pb / m) ELSE 0 END) AS jsd
FROM pairs GROUP BY topic_a, topic_b
"""

COMPLETE_CANDIDATE_VERSION_SQL = """
WITH v AS (SELECT * FROM topic_model WHERE version = 'cand-2026-03'),
s AS (SELECT count(DISTINCT topic) AS topics, min(topic) AS min_topic, max(topic) AS max_topic,
             count(DISTINCT term_id) AS terms, min(term_id) AS min_term, max(term_id) AS max_term,
             count(DISTINCT (topic, term_id)) AS cells,
             count(*) FILTER (WHERE weight IS NULL OR weight <= 0) AS bad FROM v)
SELECT 'cand-2026-03' AS version, topics::INTEGER AS topics, terms::INTEGER AS terms FROM s
WHERE topics > 0 AND min_topic = 0 AND max_topic = topics - 1 AND min_term = 0 AND max_term = terms - 1
  AND cells = topics * terms AND bad = 0
"""

APRIL_TOPIC_READY_ROWS_SQL = """
SELECT * FROM topic_ready_rows WHERE batch_date >= DATE '2026-04-01' AND batch_date < DATE '2026-05-01'
"""

STAND_IN_LEADING_TOPICS_SQL = """
WITH ids AS (SELECT DISTINCT TRY_CAST(tweet_id AS BIGINT) AS tweet_id FROM raw_posts
             WHERE TRY_CAST(tweet_id AS BIGINT) IS NOT NULL),
w AS (SELECT tweet_id, t, ((tweet_id % 9973) * (t + 3)) % 31 + 1 AS w FROM ids, range(12) AS r(t)),
e AS (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY w DESC, t) AS place
      FROM (SELECT *, sum(w) OVER (PARTITION BY tweet_id) AS total FROM w) WHERE 10 * w >= total)
SELECT i.tweet_id,
       max(CASE WHEN place = 1 THEN t END)::INTEGER AS top_1,
       max(CASE WHEN place = 2 THEN t END)::INTEGER AS top_2,
       max(CASE WHEN place = 3 THEN t END)::INTEGER AS top_3
FROM ids i LEFT JOIN e USING (tweet_id) GROUP BY i.tweet_id
"""
