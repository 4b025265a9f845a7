"""Quality rules with an isolation forest.

Two fixed rules reject texts that are very short or mostly repeat themselves.
The rest is judged by how unusual its rule statistics are: an isolation forest,
grown on labelled documents, cuts the space of statistics at random, and a
document that few cuts set apart is anomalous.  The threshold lies between the
scores of labelled good and bad documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmouth.llm.texts import labelled_sample

BLANK_BYTES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
SYMBOL_BYTES = np.frombuffer(b"#*$%&|<>", np.uint8)
UPPER_BYTES = np.arange(ord("A"), ord("Z") + 1)
MARK_BYTES = np.frombuffer(b"!\"'(),-./:;=?@[]\\^_`{}~+", np.uint8)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window which occurs more than once among ``words``."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pairs = np.unique(codes[:-1] * len(ids) + codes[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(ids) + codes[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[window] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[again + k] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def rule_statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the shares that the forest looks at.

    Symbols count in hundredths of all characters, capitals and punctuation in
    tenths: smaller differences say nothing about quality, and cuts between
    them would make ordinary texts look unusual.
    """
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars = len(text) - int(of[BLANK_BYTES].sum())
    symbols, lines, again = int(of[SYMBOL_BYTES].sum()), repeated_lines(text), repeated_words(words)
    per_char = 1 / max(chars, 1)
    shares = [round(symbols * per_char, 2), round(float(of[UPPER_BYTES].sum()) * per_char, 1),
              round(float(of[MARK_BYTES].sum()) * per_char, 1)]
    return [n, chars, symbols, lines, again], shares


@dataclass
class Forest:
    """Random trees in arrays: inner nodes split on ``feature`` at ``cut``, leaves hold their path length."""

    feature: np.ndarray  # trees x nodes, -1 in leaves
    cut: np.ndarray
    path: np.ndarray
    usual: float
    depth: int
    threshold: float = 1.0

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1; documents with short paths score high."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, cut, path in zip(self.feature, self.cut, self.path):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                down = 2 * node + 1 + (x[rows, np.maximum(f, 0)] >= cut[node])
                node = np.where(f < 0, node, down)
            total += path[node]
        return 2.0 ** (-total / max(len(self.feature), 1) / self.usual)


def usual_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a random binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(x: np.ndarray, trees: int = 200, sample: int = 64, seed: int = 7) -> Forest:
    """Grow random trees, each on ``sample`` rows of ``x``."""
    rng = np.random.default_rng(seed)
    size = min(sample, len(x))
    depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
    nodes = 2 ** (depth + 1) - 1
    forest = Forest(np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes)),
                    max(usual_path(size), 1.0), depth)
    for t in range(trees):
        waiting = [(0, 0, x[rng.choice(len(x), size, replace=False)])]
        while waiting:
            node, level, rows = waiting.pop()
            low, high = rows.min(axis=0), rows.max(axis=0)
            open_features = np.flatnonzero(high > low)
            if level == depth or len(rows) < 2 or not len(open_features):
                forest.path[t, node] = level + usual_path(len(rows))
                continue
            f = rng.choice(open_features)
            cut = rng.uniform(low[f], high[f])
            right = rows[:, f] >= cut
            forest.feature[t, node], forest.cut[t, node] = f, cut
            for side, part in ((1, rows[~right]), (2, rows[right])):
                if len(part):
                    waiting.append((2 * node + side, level + 1, part))
                else:
                    forest.path[t, 2 * node + side] = level + 1
    return forest


def fit_forest(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, keep_good: float = 0.995) -> Forest | None:
    """Grow the forest on at most ``sample_rows`` labelled documents and set its threshold.

    Only documents that pass the fixed rules count.  At least the share
    ``keep_good`` of the good ones stays below the threshold, which lies halfway
    to the median of the bad ones if that is higher.  Without good documents the
    result is None.
    """
    sample = labelled_sample(docs, labels, "quality", sample_rows)
    rows = sample.select("label", verdicts(None)("text").alias("v")).select("label", "v.*").toPandas()
    rows = rows[~rows["base_failed"].astype(bool)]
    x, good = np.array(rows["shares"].tolist(), dtype=float), rows["label"].to_numpy() == 1
    if not good.any():
        return None
    forest = grow_forest(x[np.lexsort(x.T)])  # the same forest whatever order the rows arrive in
    scores = forest.scores(x)
    usual = float(np.quantile(scores[good], keep_good))
    forest.threshold = max(usual + 1e-6, (usual + float(np.median(scores[~good]))) / 2 if (~good).any() else 0.0)
    return forest


def verdicts(forest: Forest | None):
    """A column function: the statistics of a text, ``base_failed`` and ``kept``."""
    fields = ", ".join(f"{name} long" for name in COUNTS)

    @F.pandas_udf(f"{fields}, shares array<double>, base_failed boolean, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [rule_statistics(text or "") for text in texts]
        out = pd.DataFrame([counts for counts, _ in found], columns=COUNTS)
        shares = np.array([s for _, s in found], dtype=float).reshape(len(found), -1)
        out["shares"] = list(shares)
        out["base_failed"] = (out["n_words"] < 50) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
        usual = forest is None or not len(found) or forest.scores(shares) <= forest.threshold
        out["kept"] = ~out["base_failed"] & usual
        return out

    return judge.asNondeterministic()  # else a filter on the verdict judges every text twice


def judge_documents(docs: DataFrame, forest: Forest | None, verdict: str = "verdict") -> DataFrame:
    """``docs`` with a struct column ``verdict``: the counts, ``base_failed`` and ``kept``.

    Only ``text`` is read; null has no words and fails.  An existing column
    named like ``verdict`` is replaced.  Repeated rows get equal verdicts.
    Without a forest only the fixed rules decide.
    """
    return docs.withColumn(verdict, verdicts(forest)("text"))
