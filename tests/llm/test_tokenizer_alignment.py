"""Aligned tokens against the two tokenizer libraries and plain Python.  The texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from wordmouth.llm import bpe, tokenizer_alignment
from wordmouth.llm.tokenizer_alignment import TokenizerPair


@pytest.fixture(scope="module")
def tokenizers() -> TokenizerPair:
    with open(bpe.tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return TokenizerPair(bpe.Vocabulary.read(bpe.tokenizer_file("byte_bpe_50k.json")), file.read())


def tokens_of(texts: list) -> list:
    """(id, bytes) of both tokenizers' tokens for each text, by the libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(bpe.tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=bpe.tokenizer_file("piece_bpe_32k.model"))
    byte_of = {letter: byte for byte, letter in bpe.byte_letters().items()}
    found = []
    for text in texts:
        own_a = [(i, bytes(byte_of[c] for c in a.id_to_token(i)))
                 for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        own_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                  else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        whole = (" " + (text or "")).encode()
        fits = text and all(b"".join(x for _, x in own) == whole for own in (own_a, own_b))
        found.append((own_a, own_b) if fits else ([], []))
    return found


def expected(texts: list) -> list:
    documents, counts = [], Counter()
    for own_a, own_b in tokens_of(texts):
        ends = []
        for own in own_a, own_b:
            at, places = 0, {}
            for k, (_, x) in enumerate(own):
                at += len(x)
                places[at] = k
            ends.append(places)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            k, m = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(str(x) for x, _ in own_a[i:k]) + "|" + ",".join(str(x) for x, _ in own_b[j:m]))
            links.append((own_a[k - 1][0], own_b[m - 1][0]))
            i, j = k, m
        documents.append((len(own_a), len(own_b), ";".join(groups), links))
        counts.update(links)
    best: dict = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(n_a, n_b, len(links), groups, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
            for n_a, n_b, groups, links in documents]


@pytest.mark.parametrize("slice_chars", [500_000, 100])
def test_alignment(spark, monkeypatch, tokenizers, slice_chars):
    monkeypatch.setattr(tokenizer_alignment, "SLICE_CHARS", slice_chars)
    rng = random.Random(6)
    texts = [None, "", " ", "  two  blanks ", "<|endoftext|> and <s> </s>", "日本語 🎉 ñ", "tab\there\n\nlines", "\x00 x", "▁ mark",
             "the same", "the same", "word " * 3000]
    texts += [" ".join("".join(rng.choices("aeinstrh.é", k=rng.randint(1, 9))) for _ in range(40)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, row string, same string").repartition(3)
    aligned = tokenizer_alignment.align_documents(docs, tokenizers)
    counts = tokenizer_alignment.count_links(aligned, tokenizers)
    rows = tokenizer_alignment.score_documents(aligned, counts, tokenizers).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.groups, r.n_best, r.count_sum) for r in rows] == expected(texts)
    digests = tokenizer_alignment.align_documents(docs, tokenizers, digests=True).orderBy("doc_id").collect()
    assert [d.groups for d in digests] == [hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in rows]


def test_no_documents(spark, tokenizers):
    aligned = tokenizer_alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizers)
    counts = tokenizer_alignment.count_links(aligned, tokenizers)
    assert counts.count() == tokenizer_alignment.score_documents(aligned, counts, tokenizers).count() == 0
