"""Topic models on Spark: stored models, distributed inference and training.

A model is a table ``(version, topic, term_id, term, weight, eta)``.  A
topic-word matrix of up to ``BROADCAST_CELLS`` cells is broadcast to the executors,
as MLlib does with its local LDA models; a larger one is trained as a table
(see :mod:`wordmouth.operators.topic_training`).  Documents never leave the executors:

* inference runs the E-step with ``mapInPandas`` over Arrow batches of rows,
  encoding tokens through the broadcast vocabulary, so rows keep their own
  columns and nothing is joined back or shuffled;
* training is full-batch variational Bayes.  The corpus is dealt evenly to the
  cores once.  Each pass is one Spark job: tasks add up topic sums by term, and
  the driver sets ``lambda = eta + sums``.  Several
  model configurations (topic counts, priors, training shares) train in the
  same passes over the cached corpus, so a grid search costs as many jobs as
  one fit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmouth.operators import lda_math as M
from wordmouth.operators import topic_training
from wordmouth.operators.vocabulary import bag_of_words
from wordmouth.session import work_dir

# Largest topic-word matrices (cells of all that train together) that are broadcast.
BROADCAST_CELLS = 5_000_000
DEFAULT_ETA = 0.001
MAX_ITER = 50
TOL = 1e-3
# Inference runs until a document's distribution stands still.
INFER_ITER = 2000
INFER_TOL = 1e-6


@dataclass
class TopicModel:
    """A topic-word model held as arrays: ``lam`` is topics x terms."""
    lam: np.ndarray
    vocab: list[str]
    eta: np.ndarray | None = None
    version: str | None = None
    alpha: np.ndarray | None = None
    extra: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return self.lam.shape[0]

    @property
    def n_terms(self) -> int:
        return self.lam.shape[1]

    def doc_alpha(self) -> np.ndarray:
        return self.alpha if self.alpha is not None else M.symmetric_alpha(self.k)

    def exp_elog_beta(self) -> np.ndarray:
        return np.exp(M.dirichlet_expectation(self.lam))


def model_rows(topic_model: DataFrame, version: str) -> DataFrame:
    """Rows of one stored version, one per (topic, term_id) (copies removed)."""
    rows = topic_model.where(F.col("version") == version)
    return rows.groupBy("topic", "term_id").agg(
        F.first("term").alias("term"), F.first("weight").alias("weight"), F.first("eta").alias("eta"))


@dataclass
class TopicTable:
    """A topic-word model too large to broadcast: (term_id, term, weights, eta), an array entry for each topic."""
    table: DataFrame
    k: int
    n_terms: int
    version: str | None = None

    def doc_alpha(self) -> np.ndarray:
        return M.symmetric_alpha(self.k)


def load_model(topic_model: DataFrame, version: str) -> TopicModel | TopicTable:
    """One stored version: as arrays up to ``BROADCAST_CELLS`` cells, else as a table."""
    rows = model_rows(topic_model, version)
    shape = rows.agg(F.max("topic").alias("k"), F.max("term_id").alias("v"), F.count("weight").alias("n")).first()
    if shape["k"] is None:
        raise ValueError(f"no stored model version {version!r}")
    k, v = shape["k"] + 1, shape["v"] + 1
    if shape["n"] != k * v:
        raise ValueError(f"model {version} lacks cells")
    if k * v > BROADCAST_CELLS:
        cells = F.array_sort(F.collect_list(F.struct("topic", "weight", F.coalesce("eta", F.lit(DEFAULT_ETA)).alias("eta"))))
        by_term = rows.groupBy("term_id").agg(F.first("term").alias("term"), cells.alias("cells"))
        return TopicTable(by_term.select(F.col("term_id").cast("long"), "term", F.col("cells.weight").alias("weights"),
                                         F.col("cells.eta").alias("eta")), k, v, version)
    pdf = rows.toPandas()
    lam, eta = np.empty((k, v)), np.empty((k, v))
    lam[pdf["topic"], pdf["term_id"]] = pdf["weight"]
    eta[pdf["topic"], pdf["term_id"]] = pdf["eta"].astype(float).fillna(DEFAULT_ETA)
    vocab = [""] * v
    terms = pdf.drop_duplicates("term_id")
    for tid, term in zip(terms["term_id"], terms["term"]):
        vocab[int(tid)] = term
    return TopicModel(lam=lam, vocab=vocab, eta=eta, version=version)


def _encode(tokens, index: dict) -> tuple[np.ndarray, np.ndarray]:
    """Known-term ids and their counts for one token list."""
    if tokens is None:
        return np.zeros(0, np.int64), np.zeros(0)
    ids = [index[t] for t in tokens if t in index]
    if not ids:
        return np.zeros(0, np.int64), np.zeros(0)
    uniq, counts = np.unique(np.asarray(ids, dtype=np.int64), return_counts=True)
    return uniq, counts.astype(float)


def _described(gamma: np.ndarray, lengths: list[int], tops: list[str], threshold: float) -> pd.DataFrame:
    """Topic distribution, known tokens and leading topics of documents, from their topic weights."""
    d = gamma / gamma.sum(axis=1, keepdims=True) if len(gamma) else gamma
    out = pd.DataFrame({"dist": list(d), "length": np.array(lengths, dtype=np.int64)})
    top = M.top_labels(d, len(tops), threshold) if tops else None
    for i, name in enumerate(tops):
        out[name] = pd.array(np.where(top[:, i] >= 0, top[:, i], None) if len(gamma) else [], dtype="Int32")
    return out


def _infer_from_table(df: DataFrame, tokens: str, model: TopicTable, tops: list[str], threshold: float,
                      wanted: list[str], schema: str) -> DataFrame:
    """``infer_topics`` with each group of rows joined to the weights of its own terms."""
    work_dir(df.sparkSession)
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("own"),
                     F.col(tokens).alias("tokens")).checkpoint()
    bags = bag_of_words(rows, "row", "tokens", model.table).select(
        "row", (F.col("row") / topic_training.GROUP_DOCS).cast("long").alias("group"),
        F.col("bow.term_id").cast("array<long>").alias("ids"), F.col("bow.n").cast("array<double>").alias("counts")).checkpoint()
    used = bags.select("group", F.explode("ids").alias("term_id")).distinct()
    totals, alpha = topic_training.topic_sums(model.table, "weights", model.k), model.doc_alpha()

    def work(docs: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
        batch, beta, _ = topic_training.group_batch(docs, terms, totals)
        gamma = M.e_step(batch, beta, alpha, INFER_ITER, INFER_TOL)[0]
        return _described(gamma, [int(sum(n)) for n in docs["counts"]], tops, threshold).assign(row=docs["row"].to_numpy())

    found = topic_training.with_term_weights(bags, used, model.table, work, f"row long, {schema}")
    return rows.join(found.select("row", F.struct(*found.columns[1:]).alias("found")), "row").select(
        *[F.col("own")[name].alias(name) for name in df.columns], *[F.col("found")[name].alias(name) for name in wanted])


def infer_topics(df: DataFrame, tokens: str, model: TopicModel | TopicTable, labels: bool = False,
                 places: int = 3, threshold: float = 0.1, dist: bool = True,
                 length: bool = False) -> DataFrame:
    """Add the topic distribution of each row's tokens (``dist``) and/or labels.

    Unknown tokens are ignored; a row without known tokens gets the
    normalised document prior.  With ``labels``, ``top_1``..``top_<places>``
    hold the likeliest topics with probability at least ``threshold`` (ties to
    the lower id), null where there is none.
    """
    tops = [f"top_{i + 1}" for i in range(places)] if labels else []
    wanted = (["dist"] if dist else []) + (["length"] if length else []) + tops
    schema = ", ".join(["dist array<double>", "length long", *(f"{name} int" for name in tops)])
    if isinstance(model, TopicTable):
        return _infer_from_table(df, tokens, model, tops, threshold, wanted, schema)
    sc = df.sparkSession.sparkContext
    b_beta = sc.broadcast(model.exp_elog_beta())
    b_index = sc.broadcast({t: i for i, t in enumerate(model.vocab)})
    alpha = model.doc_alpha()

    # Only the tokens pass through Python; all other columns stay as they are.
    @F.pandas_udf(schema)
    def infer(lists: pd.Series) -> pd.DataFrame:
        enc = [_encode(t, b_index.value) for t in lists]
        gamma = M.e_step(M.Batch([e[0] for e in enc], [e[1] for e in enc]), b_beta.value, alpha, INFER_ITER, INFER_TOL)[0]
        return _described(gamma, [int(e[1].sum()) for e in enc], tops, threshold)

    inferred = df.withColumn("_topics", infer.asNondeterministic()(tokens))
    return inferred.select(*df.columns, *[F.col(f"_topics.{name}").alias(name) for name in wanted])


@dataclass
class FitConfig:
    """One model to train: topic count, document prior, word prior, training share.

    The word prior is ``eta`` for every topic and term but those in ``prior``,
    a table of (topic, term_id, eta) that several configurations may share.
    """
    k: int
    alpha: np.ndarray
    eta: float = DEFAULT_ETA
    prior: DataFrame | None = None
    limit: int | None = None  # train on documents with ordinal < limit (None: all)
    name: str = ""


# Most statistic cells (tasks x topics x terms over the models of a pass) that
# tasks return straight to the driver as dense blocks; beyond it Spark sums the
# statistics by term over a shuffle.
DIRECT_STATS_LIMIT = 20_000_000
#: Most documents of one task of a pass.
TASK_DOCS = 50_000


def training_blocks(corpus: DataFrame) -> DataFrame:
    """The corpus in blocks of documents of similar length, dealt evenly to all cores.

    A pass is all computing, while the corpus itself is small: left in the partitions in which
    it was prepared, it would keep a few cores busy and the others idle.  Every core gets the same
    number of tasks: a single one left over would make all others wait in every pass.
    """
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    tasks = cores * max(1, -(-corpus.count() // (TASK_DOCS * cores)))

    def pack(batches):
        for pdf in batches:
            ordinals = pdf["ordinal"].to_numpy()
            blocks = M.Batch(list(pdf["ids"]), list(pdf["counts"])).blocks
            yield pd.DataFrame({"ordinals": [ordinals[b.docs] for b in blocks], "terms": [b.terms for b in blocks],
                                "places": [b.places.ravel() for b in blocks], "counts": [b.counts.ravel() for b in blocks]})

    return corpus.select("ordinal", "ids", "counts").repartition(tasks, "ordinal").mapInPandas(
        pack, "ordinals array<long>, terms array<long>, places array<int>, counts array<double>")


def _unpacked(row) -> M.Block:
    shape = -1, len(row.ordinals)
    return M.Block(np.arange(shape[1]), row.terms, row.places.reshape(shape), row.counts.reshape(shape))


@dataclass
class Learnt:
    """What a pass finds for one model: topics x terms statistics, the documents' part of the bound, and their words."""
    stats: np.ndarray
    bound: float = 0.0
    words: float = 0.0


def _pass(blocks: DataFrame, configs: list[FitConfig], lams: list[np.ndarray], with_bound: bool) -> list[Learnt]:
    """One E-step over all documents for every configuration.

    Each task adds up what it learns from its documents.  Small sums go to the driver as
    dense blocks, as MLlib's online LDA aggregates its statistics: one stage and no shuffle.
    Larger ones are first added up by term on Spark.
    """
    sc = blocks.sparkSession.sparkContext
    n_terms = lams[0].shape[1]
    direct = blocks.rdd.getNumPartitions() * sum(c.k for c in configs) * n_terms <= DIRECT_STATS_LIMIT
    b_betas = sc.broadcast([np.exp(M.dirichlet_expectation(lam)) for lam in lams])
    b_cfg = sc.broadcast([(c.alpha, c.limit) for c in configs])

    def learn(batches) -> list[Learnt]:
        betas, cfgs = b_betas.value, b_cfg.value
        learnt = [Learnt(np.zeros((len(alpha), n_terms))) for alpha, _ in cfgs]
        for pdf in batches:
            blocks = [(row.ordinals, _unpacked(row)) for row in pdf.itertuples()]
            parts = {limit: M.Batch.of([b if limit is None else b.only(ordinals < limit) for ordinals, b in blocks])
                     for limit in {limit for _, limit in cfgs}}
            for (alpha, limit), beta, own in zip(cfgs, betas, learnt):
                batch = parts[limit]
                if not batch.n_docs:
                    continue
                gamma, theta = M.e_step(batch, beta, alpha, MAX_ITER, TOL)
                if with_bound:
                    own.bound += M.doc_bound(batch, gamma, theta, beta, alpha)
                    own.words += batch.words()
                else:
                    terms, sums = M.topic_stats(batch, theta, beta)
                    own.stats[:, terms] += sums.T
        return learnt

    def dense(batches):
        learnt = learn(batches)
        yield pd.DataFrame({"cfg": range(len(learnt)), "stats": [own.stats.tobytes() for own in learnt],
                            "bound": [own.bound for own in learnt], "words": [own.words for own in learnt]})

    def by_term(batches):
        for ci, own in enumerate(learn(batches)):
            terms = np.flatnonzero(own.stats.any(axis=0))
            none = np.zeros(len(terms))
            yield pd.DataFrame({"cfg": ci, "term_id": [*terms, -1], "stats": [*own.stats[:, terms].T, np.zeros(0)],
                                "bound": [*none, own.bound], "words": [*none, own.words]})

    found = [Learnt(np.zeros(lam.shape)) for lam in lams]
    if direct:
        for r in blocks.mapInPandas(dense, "cfg int, stats binary, bound double, words double").collect():
            own = found[r["cfg"]]
            own.stats += np.frombuffer(r["stats"]).reshape(own.stats.shape)
            own.bound += r["bound"]
            own.words += r["words"]
    else:
        kmax = max(c.k for c in configs)
        rows = blocks.mapInPandas(by_term, "cfg int, term_id long, stats array<double>, bound double, words double")
        sums = rows.groupBy("cfg", "term_id").agg(*[F.sum(F.get("stats", F.lit(i))).alias(f"v{i}") for i in range(kmax)],
                                                  F.sum("bound").alias("bound"), F.sum("words").alias("words")).toPandas()
        for ci, rows_of in sums.groupby("cfg"):
            own, terms = found[ci], rows_of[rows_of["term_id"] >= 0]
            own.stats[:, terms["term_id"].to_numpy()] = terms[[f"v{i}" for i in range(len(own.stats))]].to_numpy(dtype=float).T
            own.bound, own.words = float(rows_of["bound"].sum()), float(rows_of["words"].sum())
    b_betas.unpersist()
    b_cfg.unpersist()
    return found


def _per_word(learnt: Learnt, lam: np.ndarray, eta: np.ndarray) -> float:
    return (learnt.bound + M.topic_bound(lam, eta)) / learnt.words if learnt.words else float("nan")


def config_groups(configs: list[FitConfig], n_terms: int) -> list[list[int]]:
    """Indices of ``configs`` in groups whose matrices together have up to ``BROADCAST_CELLS`` cells.

    A larger configuration is a group of its own.
    """
    groups, cells = [], 0
    for i, c in enumerate(configs):
        size = c.k * n_terms
        if not groups or cells + size > BROADCAST_CELLS:
            groups.append([])
            cells = 0
        groups[-1].append(i)
        cells += size
    return groups


@dataclass
class Fitted:
    """Trained models: (cfg, topic, term_id, weight, eta) with ``cfg`` the place of the
    configuration, and the per-word bound of each on its training documents."""
    weights: DataFrame
    bounds: list[float | None]


def fit(corpus: DataFrame, n_terms: int, configs: list[FitConfig], passes: int, seed: int = 5,
        with_bound: bool = True) -> Fitted:
    """Train every configuration with full-batch variational Bayes.

    ``corpus`` has ``ordinal`` (document position), ``ids`` and ``counts``
    (its bag of words); it should be cached by the caller.  Configurations whose
    matrices are small enough train together, one E-step per pass for all of them;
    a larger one trains alone with its weights in a table partitioned by term.  The
    models are the same either way.
    """
    tables, bounds, blocks = [], [], None
    for group in config_groups(configs, n_terms):
        first = configs[group[0]]
        if first.k * n_terms > BROADCAST_CELLS:
            own = corpus if first.limit is None else corpus.where(F.col("ordinal") < first.limit)
            if first.prior is not None and not first.prior.where(F.col("topic") >= first.k).isEmpty():
                raise ValueError(f"the prior has more than {first.k} topics")
            weights, bound = topic_training.train(own, n_terms, first.k, first.alpha, first.eta, first.prior, passes,
                                                  seed, with_bound)
            tables.append(weights.select(F.lit(group[0]).alias("cfg"), "*"))
            bounds.append(bound)
        else:
            if blocks is None:
                blocks = training_blocks(corpus).persist(StorageLevel.MEMORY_AND_DISK)
            table, own_bounds = _fit_group(blocks, n_terms, [configs[i] for i in group], passes, seed, with_bound)
            tables.append(table.withColumn("cfg", F.col("cfg") + group[0]))
            bounds += own_bounds
    if blocks is not None:
        blocks.unpersist()
    weights = tables[0]
    for table in tables[1:]:
        weights = weights.unionByName(table)
    return Fitted(weights, bounds)


def prior_matrices(configs: list[FitConfig], n_terms: int) -> list[np.ndarray]:
    """The word prior of each configuration as topics x terms."""
    found: dict[int, pd.DataFrame] = {}
    matrices = []
    for c in configs:
        eta = np.full((c.k, n_terms), float(c.eta))
        if c.prior is not None:
            if id(c.prior) not in found:
                found[id(c.prior)] = c.prior.select("topic", "term_id", "eta").toPandas()
            cells = found[id(c.prior)]
            if len(cells) and cells["topic"].max() >= c.k:
                raise ValueError(f"the prior has more than {c.k} topics")
            eta[cells["topic"].to_numpy(dtype=int), cells["term_id"].to_numpy(dtype=int)] = cells["eta"].to_numpy(dtype=float)
        matrices.append(eta)
    return matrices


def _fit_group(blocks: DataFrame, n_terms: int, configs: list[FitConfig], passes: int, seed: int,
               with_bound: bool) -> tuple[DataFrame, list[float | None]]:
    etas = prior_matrices(configs, n_terms)
    lams = [topic_training.starting_weights(np.arange(n_terms), c.k, seed).T for c in configs]
    for _ in range(passes):
        learnt = _pass(blocks, configs, lams, with_bound=False)
        lams = [eta + own.stats for eta, own in zip(etas, learnt)]
    bounds: list[float | None] = [None] * len(configs)
    if with_bound:
        bounds = [_per_word(*own) for own in zip(_pass(blocks, configs, lams, with_bound=True), lams, etas)]
    cells = pd.concat([pd.DataFrame({
        "cfg": np.int32(ci), "topic": np.repeat(np.arange(c.k, dtype=np.int32), n_terms),
        "term_id": np.tile(np.arange(n_terms, dtype=np.int32), c.k), "weight": lams[ci].ravel(), "eta": etas[ci].ravel()})
        for ci, c in enumerate(configs)])
    return blocks.sparkSession.createDataFrame(cells, "cfg int, topic int, term_id int, weight double, eta double"), bounds


def likelihood_bound(corpus: DataFrame, model: TopicModel | TopicTable) -> float:
    """Per-word variational bound of a fixed model on the given documents."""
    if isinstance(model, TopicTable):
        work_dir(corpus.sparkSession)
        docs = corpus.select((F.col("ordinal") / topic_training.GROUP_DOCS).cast("long").alias("group"), "ids", "counts")
        used = docs.select("group", F.explode("ids").alias("term_id")).distinct()
        return topic_training.per_word_bound(docs, used, model.table, model.k, model.doc_alpha())
    cfg = FitConfig(k=model.k, alpha=model.doc_alpha())
    eta = model.eta if model.eta is not None else np.full(model.lam.shape, DEFAULT_ETA)
    return _per_word(_pass(training_blocks(corpus), [cfg], [model.lam], with_bound=True)[0], model.lam, eta)
