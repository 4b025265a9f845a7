"""A quality classifier: a factorisation machine.

A text becomes a sparse vector of its distinct words, hashed into a fixed number
of places, and of statistics of its structure and size.  Besides a weight, each
place has a short factor; the product of two factors weighs the pair.  All pairs
together cost linear time, as half of (sum of factors) squared minus the sum of
squared factors.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmouth.llm.texts import labelled_sample

WORD_PLACES = 4096
SIZE_PLACES = 16
STATISTICS = 10
PLACES = WORD_PLACES + SIZE_PLACES + STATISTICS


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The word and size places of a text, and its structure statistics."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    distinct = set(words)
    places = {crc32(w) % WORD_PLACES for w in distinct}
    places.add(WORD_PLACES + min(len(words).bit_length(), SIZE_PLACES - 1))
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, size, lines = max(len(words), 1), max(len(raw), 1), text.count("\n") + 1
    stats = [len(raw) / n / 10, len(distinct) / n, of[65:91].sum() / size, of[97:123].sum() / size,
             of[48:58].sum() / size, of[33:48].sum() / size, of[58:65].sum() / size,
             of[91:97].sum() / size + of[123:127].sum() / size, np.log1p(n / lines) / 5,
             len(set(text.split("\n"))) / lines]
    return np.fromiter(sorted(places), np.int32, len(places)), np.array(stats)


@dataclass
class Machine:
    """Weights and factors of every place; ``mean`` and ``spread`` scale the statistics."""

    offset: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def score(self, places: np.ndarray, stats: np.ndarray) -> float:
        """The likelihood that a text is good, 0 to 1."""
        x = np.concatenate([np.full(len(places), len(places) ** -0.5), np.clip((stats - self.mean) / self.spread, -8, 8)])
        at = np.concatenate([places, np.arange(PLACES - STATISTICS, PLACES)])
        parts = self.factors[at] * x[:, None]
        value = self.offset + self.weights[at] @ x + 0.5 * ((parts.sum(0) ** 2).sum() - (parts ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8, passes: int = 12,
          batch: int = 64, rate: float = 0.05, penalty: float = 1e-4, seed: int = 7) -> Machine:
    """Fit a machine by adaptive gradient steps over batches of texts; both labels weigh the same."""
    rng = np.random.default_rng(seed)
    stats = np.array([s for _, s in texts])
    m = Machine(0.0, np.zeros(PLACES), rng.normal(0, 0.02, (PLACES, rank)), stats.mean(0), stats.std(0) + 1e-3)
    seen_w, seen_v, seen_0 = np.full(PLACES, 1e-6), np.full((PLACES, rank), 1e-6), 1e-6
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    scaled, own = np.clip((stats - m.mean) / m.spread, -8, 8), np.arange(PLACES - STATISTICS, PLACES)
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
            x = np.zeros((len(rows), PLACES))
            for i, r in enumerate(rows):
                x[i, texts[r][0]] = len(texts[r][0]) ** -0.5
            x[:, own] = scaled[rows]
            at = np.flatnonzero(x.any(axis=0))
            x = x[:, at]
            v = m.factors[at]
            sums = x @ v
            value = m.offset + x @ m.weights[at] + 0.5 * ((sums ** 2).sum(1) - (x ** 2 @ v ** 2).sum(1))
            miss = balance[rows] * (1 / (1 + np.exp(-np.clip(value, -30, 30))) - labels[rows]) / len(rows)
            step_w = miss @ x + penalty * m.weights[at]
            step_v = x.T @ (miss[:, None] * sums) - (miss @ x ** 2)[:, None] * v + penalty * v
            seen_w[at] += step_w ** 2
            seen_v[at] += step_v ** 2
            seen_0 += miss.sum() ** 2
            m.weights[at] -= rate * step_w / np.sqrt(seen_w[at])
            m.factors[at] -= rate * step_v / np.sqrt(seen_v[at])
            m.offset -= rate * miss.sum() / np.sqrt(seen_0)
    return m


def fit_machine(docs: DataFrame, labels: DataFrame, learn_from=None, sample_rows: int = 4_000) -> Machine | None:
    """Train on at most ``sample_rows`` labelled documents; None without documents of both labels."""
    @F.pandas_udf("places array<int>, stats array<double>")
    def vectors(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features(t or "") for t in texts], columns=["places", "stats"])

    sample = labelled_sample(docs, labels, "quality", sample_rows, learn_from)
    rows = sample.select("label", vectors("text").alias("x")).select("label", "x.*").toPandas()
    if rows["label"].nunique() < 2:
        return None
    found = sorted((list(s), list(p), y) for p, s, y in zip(rows["places"], rows["stats"], rows["label"]))
    texts = [(np.array(places, np.int32), np.array(stats)) for stats, places, _ in found]
    return train(texts, np.array([y for *_, y in found], dtype=float))


def quality(docs: DataFrame, machine: Machine | None, score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``: how likely the text is of good quality, 0 to 1.

    Only ``text`` is read; null counts as empty.  An existing column named like
    ``score`` is replaced.  Without a machine every text scores 0.5.
    """
    if machine is None:
        return docs.withColumn(score, F.lit(0.5))

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series([machine.score(*features(t or "")) for t in texts], dtype=float)

    return docs.withColumn(score, rate("text"))
