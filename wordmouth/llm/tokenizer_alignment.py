"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the
two are linked, and the tokens between two such places form a group.  Most groups are
one token on either side with the same bytes; an array made beforehand gives the
second vocabulary's id for each id of the first, so these are counted in a vector as
long as the vocabulary.  Only the links of other groups are counted by a shuffle of
id pairs.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmouth.llm.bpe import Vocabulary
from wordmouth.llm.texts import row_number, whole_text, written

#: Characters of text that a worker lines up at a time, about.
SLICE_CHARS = 500_000


@dataclass
class TokenizerPair:
    """A byte-level BPE vocabulary (A) and the bytes of a SentencePiece model file (B)."""

    first: Vocabulary
    second: bytes

    def aligner(self) -> Aligner:
        """The aligner of this pair, built on first use and kept with it."""
        if "built" not in self.__dict__:
            self.built = Aligner(self)
        return self.built

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "built"}


class Aligner:
    """Lines up the tokens of texts, many texts at once."""

    def __init__(self, pair: TokenizerPair):
        import sentencepiece

        self.a, self.b = pair.first.encoder(), sentencepiece.SentencePieceProcessor(model_proto=pair.second)
        size_a, size_b = max(self.a.bytes_of) + 1, self.b.get_piece_size()
        bytes_a = [self.a.bytes_of.get(i, b"") for i in range(size_a)]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(size_b)))]
        first_b: dict[bytes, int] = {}
        for i, own in enumerate(self.bytes_b):
            if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i)):
                first_b.setdefault(own, i)
        #: For each A id the B id with the same bytes, or -1.
        self.same = np.array([first_b.get(own, -1) for own in bytes_a])
        self.length_a, self.length_b = (np.array(list(map(len, x))) for x in (bytes_a, self.bytes_b))
        # An id with what follows it: the next of its side, the other side, or the next group.
        self.written = [f"{i}{mark}".encode() for size, marks in ((size_a, ",|"), (size_b, ",;"))
                        for mark in marks for i in range(size)]

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text; none if B's tokens don't spell it out."""
        none, ids_a, ids_b = np.empty(0, np.int64), [], []
        for text, ids in zip(texts, self.b.encode(texts, num_threads=1)):
            whole = b" " + text.encode("utf-8", "replace")
            fits = text and b"".join(map(self.bytes_b.__getitem__, ids)) == whole
            ids_a.append(np.frombuffer(self.a.encode_plain(" " + text), "<u4").astype(np.int64) if fits else none)
            ids_b.append(np.array(ids, np.int64) if fits else none)
        return ids_a, ids_b

    def align(self, texts: list[str]) -> dict[str, list]:
        """Columns with an entry for each text; see ``align_documents``."""
        ids_a, ids_b = self.tokens(texts)
        n_a, n_b = (np.array(list(map(len, x))) for x in (ids_a, ids_b))
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        # The last tokens of the groups.  A text's last tokens always end together.
        last_a = np.isin(ends_a, ends_b, assume_unique=True)
        last_b = np.isin(ends_b, ends_a, assume_unique=True)
        at_a, at_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        alone = (np.diff(at_a, prepend=-1) == 1) & (np.diff(at_b, prepend=-1) == 1) & (self.same[a[at_a]] == b[at_b])
        owner = np.repeat(np.arange(len(texts)), n_a)[at_a]

        # Write each group's A ids, then its B ids.
        codes = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        codes[np.arange(len(a)) + np.r_[0, at_b + 1][group_a]] = a + len(self.same) * last_a
        codes[np.arange(len(b)) + (at_a + 1)[group_b]] = 2 * len(self.same) + b + len(self.bytes_b) * last_b
        edges = np.r_[0, np.cumsum(n_a + n_b)]
        groups = [b"".join(map(self.written.__getitem__, codes[s:e].tolist()))[:-1] for s, e in zip(edges[:-1], edges[1:])]

        def by_text(values: np.ndarray, owners: np.ndarray) -> list[np.ndarray]:
            return np.split(values, np.searchsorted(owners, np.arange(1, len(texts))))

        pairs = np.stack([owner, a[at_a] << 32 | b[at_b]], axis=1)[~alone]
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        first = np.flatnonzero(np.r_[True, (pairs[1:] != pairs[:-1]).any(axis=1)][:len(pairs)])
        times = np.diff(np.r_[first, len(pairs)])
        return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner, minlength=len(texts)), "groups": groups,
                "same": [x.astype("<u4").tobytes() for x in by_text(a[at_a][alone], owner[alone])],
                "pairs": by_text(pairs[first, 1], pairs[first, 0]), "times": by_text(times, pairs[first, 0])}


def slices(texts: pd.Series):
    """Neighbouring texts of about ``SLICE_CHARS`` characters together."""
    upto = texts.str.len().cumsum().to_numpy() // SLICE_CHARS
    return np.split(texts.to_numpy(), np.flatnonzero(np.diff(upto)) + 1) if len(texts) else []


def align_documents(docs: DataFrame, tokenizers: TokenizerPair, digests: bool = False) -> DataFrame:
    """The aligned tokens of every document, stored, with a row number.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A encodes a
    space and the text, B the text, before which it sets the space itself; special
    tokens written out in a text are plain text.  Returns row, doc_id, n_a, n_b,
    n_groups and ``groups``: ids like ``a1,a2|b1;a3|b2``, or their SHA-256.  Links
    between tokens of the same bytes are listed in ``same`` by A's id, as 32-bit
    integers; the others in ``pairs`` (A's id in the upper, B's in the lower 32 bits),
    each once, with ``times``.  Null and empty texts, and those that B doesn't spell out byte
    by byte, have no tokens.  Repeated rows each return their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align(batches):
        aligner = shared.value.aligner()
        for batch in batches:
            done = 0
            for texts in slices(batch["text"]):
                found = aligner.align(texts.tolist())
                found["groups"] = [(hashlib.sha256(g).hexdigest() if digests else g.decode()) if g else ""
                                   for g in found["groups"]]
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[done:done + len(texts)], **found})
                done += len(texts)

    kind = dict(docs.dtypes)["doc_id"]
    return written(docs.select("doc_id", whole_text("text").alias("text")).mapInPandas(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, same binary, pairs array<long>, "
               "times array<long>").select(row_number(), "*"))


def count_links(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """How often each A id and B id are linked in all of ``align_documents``' rows: a_id, b_id, n and best_of_b.

    ``best_of_b`` marks the pairs that no other pair of the same B id outnumbers.
    """
    shared = aligned.sparkSession.sparkContext.broadcast(tokenizers)

    def count_same(batches):
        same = shared.value.aligner().same
        counts = np.zeros(len(same), np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch["same"]), "<u4"), minlength=len(same))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"a_id": used, "b_id": same[used], "n": counts[used]})

    alike = aligned.select("same").mapInPandas(count_same, "a_id long, b_id long, n long")
    others = (aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
              .groupBy("p.pairs").agg(F.sum("p.times").alias("n"))
              .select(F.shiftright("pairs", 32).alias("a_id"), F.col("pairs").bitwiseAND(2 ** 32 - 1).alias("b_id"), "n"))
    counts = written(alike.groupBy("a_id", "b_id").agg(F.sum("n").alias("n")).unionByName(others))
    best = counts.groupBy("b_id").agg(F.max("n").alias("best"))  # no longer than B's vocabulary
    return counts.join(F.broadcast(best), "b_id").select("a_id", "b_id", "n", (F.col("n") == F.col("best")).alias("best_of_b"))


def score_documents(aligned: DataFrame, counts: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """How usual the links of each document are: ``aligned`` with n_best and count_sum.

    n_best counts the document's links that are the best of their B id, count_sum
    adds up how often the pair of each link is linked in the corpus.
    """
    context = aligned.sparkSession.sparkContext
    same = tokenizers.aligner().same
    pairs = counts.withColumn("pairs", F.shiftleft("a_id", 32).bitwiseOR(F.col("b_id")))
    # Tokens of the same bytes: a row for each id of A at most.
    rows = counts.join(F.broadcast(aligned.sparkSession.createDataFrame(
        pd.DataFrame({"a_id": np.arange(len(same)), "b_id": same}))), ["a_id", "b_id"]).toPandas()
    vectors = np.zeros((2, len(same)), np.int64)
    vectors[:, rows["a_id"]] = rows["n"], rows["best_of_b"]
    shared = context.broadcast(vectors)

    def add_up(batches):
        for batch in batches:
            ids = [np.frombuffer(own, "<u4") for own in batch["same"]]
            sums = np.array([shared.value[:, own].sum(axis=1) for own in ids]).reshape(-1, 2)
            yield batch.drop(columns="same").assign(same_sum=sums[:, 0], same_best=sums[:, 1])

    names = [name for name in aligned.columns if name not in ("same", "pairs", "times")]
    kinds = ", ".join(f"{name} {kind}" for name, kind in aligned.dtypes if name in names)
    others = (aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
              .select("row", "p.pairs", "p.times").join(pairs.select("pairs", "n", "best_of_b"), "pairs")
              .groupBy("row").agg(F.sum(F.col("n") * F.col("times")).alias("other_sum"),
                                  F.sum(F.when(F.col("best_of_b"), F.col("times"))).alias("other_best")))
    zero = F.lit(0).cast("long")
    return (aligned.select(*names, "same").mapInPandas(add_up, f"{kinds}, same_sum long, same_best long")
            .join(others, "row", "left")
            .select(*names, (F.col("same_best") + F.coalesce("other_best", zero)).alias("n_best"),
                    (F.col("same_sum") + F.coalesce("other_sum", zero)).alias("count_sum")))
