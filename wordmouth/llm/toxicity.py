"""Toxicity from a weighted lexicon.

Texts are folded first: letters of other alphabets that look Latin, accents and
digits that stand for letters all become the plain letter.  One Aho-Corasick
pass then finds every lexicon term and every exception phrase.  A term counts
where a word begins with it and no exception covers it.  Besides the built-in
insults the lexicon holds word beginnings learnt from labelled documents, which
covers other languages.  The summed weights, normalised by length, become a
probability that is calibrated on the same documents.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmouth.llm.texts import labelled_sample, stored

#: Insults and their weights; a word that begins with one counts.
LEXICON = {
    "idiot": 4.0, "moron": 4.0, "stupid": 3.0, "imbecile": 4.0, "dumbass": 4.0, "loser": 3.0, "scum": 4.0,
    "trash": 3.0, "garbage": 2.0, "pathetic": 3.0, "worthless": 3.0, "disgusting": 3.0, "clown": 3.0,
    "bastard": 4.0, "bitch": 4.0, "asshole": 4.0, "fuck": 4.0, "shit": 3.0, "whore": 4.0, "slut": 4.0,
    "retard": 4.0, "vermin": 3.0, "subhuman": 4.0,
}
#: Phrases in which a lexicon term is harmless.
EXCEPTIONS = ["trash can", "trash bin", "take out the trash", "garbage collection", "garbage collector",
              "garbage can", "clown fish", "clown nose", "circus clown", "loser bracket", "stupid simple"]
#: Letters of other alphabets and signs that are read as a Latin letter.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "ı": "i", "ł": "l", "ø": "o", "@": "a", "$": "s",
}
#: Digits that are read as a letter.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}


class Folding(dict):
    """A translation table that grows with the characters it meets."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        plain = unicodedata.normalize("NFKD", char)[:1] or char
        plain = LOOKALIKES.get(plain, DIGITS.get(plain, plain))
        self[code] = out = plain if plain.isalnum() or plain.isspace() else " "
        return out


#: Lengths of the word beginnings that can be learnt.
LENGTHS = range(4, 9)


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases, and the line that turns a level into a probability."""

    weights: dict[str, float]
    exceptions: list[str]
    line: tuple[float, ...] = (4.0, 0.0, 0.0, -3.0)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        fold = Folding()
        for phrase in self.exceptions:
            found.add_word(phrase.translate(fold), (len(phrase), 0.0))
        for term, weight in self.weights.items():
            found.add_word(term.translate(fold), (len(term), weight))
        found.make_automaton()
        return found


def toxic_weight(plain: str, automaton) -> float:
    """The summed weights of a folded text: the heaviest term of each word outside exception phrases."""
    plain = f" {plain} "
    terms: dict[int, float] = {}
    harmless = []
    for end, (length, weight) in automaton.iter(plain):
        start = end - length + 1
        if plain[start - 1].isalnum():
            continue
        if weight:
            terms[start] = max(weight, terms.get(start, 0.0))
        elif not plain[end + 1].isalnum():
            harmless.append((start, end))
    return sum(w for at, w in terms.items() if not any(a <= at <= b for a, b in harmless))


def level(text: str, automaton, fold: Folding) -> list[float]:
    """The toxic weight over the square root of the length, and the length itself."""
    plain = text.translate(fold)
    size = (len(plain.split()) + 10) ** 0.5
    return [toxic_weight(plain, automaton) / size, size / 10, 1 / size, 1.0]


def levels(lexicon: Lexicon):
    """A column function: the values that ``lexicon.line`` weighs."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        automaton, fold = lexicon.automaton(), Folding()
        return pd.Series([level(t or "", automaton, fold) for t in texts], dtype=object)

    return measure


def word_starts(texts: pd.Series) -> pd.Series:
    """How many words of a folded text begin with each sequence of ``LENGTHS`` letters."""
    fold = Folding()
    return pd.Series([dict(Counter(w[:k] for w in t.translate(fold).split() for k in LENGTHS if len(w) >= k))
                      for t in texts], dtype=object)


def telling_starts(sample: DataFrame, least_share: float = 0.01, least_lift: float = 8.0,
                   least_spread: float = 2.0) -> dict[str, float]:
    """Word beginnings much more frequent in toxic than in other texts, with the log of how much.

    At least ``least_share`` of the toxic texts, and three, must hold one, which
    bounds how many there can be.  The share of toxic texts that hold one must be
    ``least_spread`` times that of the others, so that a common word which a few
    texts repeat isn't taken for an insult.  Copies of a text count once.
    """
    starts = F.pandas_udf(word_starts, "map<string,int>")("text")
    texts = stored(sample.dropDuplicates(["text"]).select("label", starts.alias("starts")))
    toxic, other = texts.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    counts = (texts.select("label", F.explode("starts").alias("start", "times")).groupBy("start")
              .agg(F.sum("label").alias("texts"), F.sum(1 - F.col("label")).alias("other_texts"),
                   F.sum(F.col("times") * F.col("label")).alias("toxic"),
                   F.sum(F.col("times") * (1 - F.col("label"))).alias("other")))
    totals = counts.where(F.length("start") == LENGTHS[0]).agg(F.sum("toxic"), F.sum("other")).first()
    if not toxic or not totals[1]:
        return {}
    lift = (F.col("toxic") + 0.5) / float(totals[0] or 1) / ((F.col("other") + 1) / float(totals[1]))
    spread = F.col("texts") * other >= least_spread * toxic * F.col("other_texts")
    found = counts.where((F.col("texts") >= max(3.0, least_share * toxic)) & (lift >= least_lift) & spread)
    return {r.start: r.weight for r in found.select("start", F.log(lift).alias("weight")).collect()}


def fit_lexicon(docs: DataFrame, labels: DataFrame, learn_from=None, sample_rows: int = 10_000) -> Lexicon:
    """Extend the lexicon and calibrate its probabilities on at most ``sample_rows`` labelled documents.

    Without documents of both labels the built-in lexicon and line are used.
    """
    sample = labelled_sample(docs, labels, "toxic", sample_rows, learn_from)
    lexicon = Lexicon(telling_starts(sample) | LEXICON, EXCEPTIONS)
    rows = sample.select(levels(lexicon)("text").alias("level"), "label").toPandas()
    if rows["label"].nunique() < 2:
        return Lexicon(LEXICON, EXCEPTIONS)
    return replace(lexicon, line=fit_line(np.array(rows["level"].tolist()), rows["label"].to_numpy(float)))


def fit_line(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[float, ...]:
    """Logistic regression by Newton steps; both labels weigh the same."""
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    line = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        gradient = x.T @ (weight * (p - y)) / len(y) + penalty * line
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x / len(y) + penalty * np.eye(len(line))
        step = np.linalg.solve(curve, gradient)
        line = line - step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(float(v) for v in line)


def toxicity(docs: DataFrame, lexicon: Lexicon, score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``: how likely the text is toxic, 0 to 1.

    Only ``text`` is read; null and empty texts hold no terms and score low.  An
    existing column named like ``score`` is replaced.
    """
    value = F.aggregate(F.zip_with(levels(lexicon)("text"), F.array(*map(F.lit, lexicon.line)), lambda a, b: a * b),
                        F.lit(0.0), lambda total, part: total + part)
    return docs.withColumn(score, 1 / (1 + F.exp(-value)))
