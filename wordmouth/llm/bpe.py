"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

BPE has one token sequence for every prefix of a word, and a prefix's sequence is
that of a shorter prefix plus one last token.  An automaton of the vocabulary
finds all tokens that end at a position; the last token is the one that is
compatible with the last token before it, meaning that merging never joins the
two.  Storing the last token of every prefix and walking back from the end gives
the exact ids without replaying the merges.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's byte-level scheme cuts a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words and pairs of tokens that a worker remembers at a time.
REMEMBERED = 1_000_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Token ids, merges by rank, and special tokens of a byte-level BPE tokenizer file."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"]]
        return cls(data["model"]["vocab"], merges, {t["content"]: t["id"] for t in data["added_tokens"]})

    def encoder(self) -> Encoder:
        """The encoder of this vocabulary, built on first use and kept with it."""
        if "built" not in self.__dict__:
            self.built = Encoder(self)
        return self.built

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "built"}


class Encoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick
        import regex

        self.ids = vocabulary.ids
        self.rank = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        self.parts = {left + right: (left, right) for left, right in vocabulary.merges}
        self.tokens = ahocorasick.Automaton()
        for token in self.ids:
            self.tokens.add_word(token, token)
        self.tokens.make_automaton()
        self.packed = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}
        letters = byte_letters()
        self.letters = "".join(letters[b] for b in range(256))
        byte_of = {letter: b for b, letter in letters.items()}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in self.ids.items()}
        self.bytes_of |= {i: token.encode() for token, i in vocabulary.special.items()}
        self.words = regex.compile(WORD_PATTERN)
        self.gaps = regex.compile(r" \s")  # blanks that a cut at a space would part
        self.special = vocabulary.special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.together: dict[tuple[str, str], bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The pieces that stand at a token's left (0) or right (1) edge while it is
        merged, each with the rank of the merge that ends it; the token itself last."""
        if (token, side) not in self.edges:
            found, piece = [(token, len(self.rank))], token
            while piece in self.parts:
                rank = self.rank[self.parts[piece]]
                piece = self.parts[piece][side]
                found.append((piece, rank))
            self.edges[token, side] = found[::-1]
        return self.edges[token, side]

    def compatible(self, left: str, right: str) -> bool:
        """True if merging ``left + right`` ends in just these two tokens.

        It doesn't if two pieces that meet at the border have a merge that comes
        before both are merged away from it.  Equal merges go from left to right,
        so the border's merge loses to the left piece's and wins over the right's.
        """
        rank_of = self.rank.get
        for a, a_ends in self.edge(left, 1):
            for b, b_ends in self.edge(right, 0):
                rank = rank_of((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def encode_word(self, word: str) -> bytes:
        """The ids of one word as little-endian 32-bit integers."""
        letters = word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        whole = self.packed.get(letters)
        if whole is not None:
            return whole
        last: list[str | None] = [None] * (len(letters) + 1)
        last[0] = ""
        together = self.together
        for end, token in self.tokens.iter(letters):
            if last[end + 1] is None:
                before = last[end + 1 - len(token)]
                if before is None:
                    continue
                fits = together.get((before, token))
                if fits is None:
                    fits = together[before, token] = not before or self.compatible(before, token)
                if fits:
                    last[end + 1] = token
        found, at = [], len(letters)
        while at:
            token = last[at]
            found.append(self.packed[token])
            at -= len(token)
        return b"".join(found[::-1])

    def encode_words(self, text: str) -> bytes:
        """Cut a text into words and encode each, or look it up."""
        known, out = self.known, []
        if len(self.together) > REMEMBERED:
            self.together.clear()
        for word in self.words.findall(text):
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) < 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode_plain(self, text: str) -> bytes:
        """Encode a text without special tokens.

        No word runs on into a space that follows a letter, digit or mark, so the
        text may be cut there; the pieces repeat and most are known already.
        """
        if self.gaps.search(text):
            return self.encode_words(text)
        first, *others = text.split(" ")
        known, out = self.known, [self.encode_words(first)]
        if len(known) > REMEMBERED:
            known.clear()
        for piece in others:
            piece = " " + piece
            ids = known.get(piece)
            if ids is None:
                ids = self.encode_words(piece)
                if len(piece) < 64:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The ids of a text; special tokens written out in it become their own ids."""
        if self.cut is None or not any(token in text for token in self.special):
            return self.encode_plain(text)
        return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special
                        else self.encode_plain(part) for part in self.cut.split(text))

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, digests: bool = False) -> DataFrame:
    """One row per document: doc_id, n_tokens and ``ids``, or digests of the ids and of the decoded text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``ids``
    holds little-endian 32-bit integers.  Null and empty texts have no tokens;
    repeated rows each return their own.  The vocabulary, fixed in size, is
    broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        encoder = shared.value.encoder()  # a worker keeps the broadcast value from task to task
        for batch in batches:
            ids = [encoder.encode(text or "") for text in batch["text"]]
            out = pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [len(i) // 4 for i in ids]})
            if digests:
                out["ids_sha256"] = [hashlib.sha256(i).hexdigest() for i in ids]
                out["decoded_sha256"] = [hashlib.sha256(encoder.decode(i).encode()).hexdigest() for i in ids]
            else:
                out["ids"] = ids
            yield out

    kind = dict(docs.dtypes)["doc_id"]
    columns = "ids_sha256 string, decoded_sha256 string" if digests else "ids binary"
    return docs.select("doc_id", F.col("text").cast("string")).mapInPandas(
        encode, f"doc_id {kind}, n_tokens long, {columns}")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
