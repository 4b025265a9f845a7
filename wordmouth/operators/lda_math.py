"""NumPy kernels of variational LDA, run inside Spark tasks on Arrow batches.

These are the per-batch numerical steps of variational Bayes for LDA
(Hoffman, Blei and Bach 2010): the document E-step, the topic-word
sufficient statistics it produces, and the per-document part of the
likelihood bound.  Documents of similar length lie side by side in blocks, so
every iteration is a handful of vectorised array operations over all documents
of a block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

EPS = 1e-100
#: Entries (a term of a document) of a block.
BLOCK_ENTRIES = 8192
#: Share of documents still on their way at which those that stand still leave the arrays.
STILL_RUNNING = 0.7
_HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


def digamma(x: np.ndarray) -> np.ndarray:
    """Digamma for positive arguments: recurrence up to 6, then the asymptotic series."""
    x = np.asarray(x, dtype=float)
    shift = np.zeros_like(x)
    z = x.copy()
    for _ in range(6):
        small = z < 6
        if not small.any():
            break
        shift = shift - np.where(small, 1.0 / z, 0.0)
        z = np.where(small, z + 1, z)
    inv = 1.0 / z
    inv2 = inv * inv
    series = np.log(z) - 0.5 * inv - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (
        1 / 240 - inv2 * (1 / 132)))))
    return series + shift


def gammaln(x: np.ndarray) -> np.ndarray:
    """Log-gamma for positive arguments: recurrence up to 7, then Stirling's series."""
    x = np.asarray(x, dtype=float)
    shift = np.zeros_like(x)
    z = x.copy()
    for _ in range(7):
        small = z < 7
        if not small.any():
            break
        shift = shift - np.where(small, np.log(z), 0.0)
        z = np.where(small, z + 1, z)
    inv = 1.0 / z
    inv2 = inv * inv
    series = (z - 0.5) * np.log(z) - z + _HALF_LOG_2PI + inv * (
        1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 * (1 / 1680))))
    return series + shift


def dirichlet_expectation(a: np.ndarray) -> np.ndarray:
    """E[log x] of Dirichlet rows: digamma(a) - digamma(row sum)."""
    if a.ndim == 1:
        return digamma(a) - digamma(a.sum())
    return digamma(a) - digamma(a.sum(axis=1))[:, None]


def symmetric_alpha(k: int) -> np.ndarray:
    return np.full(k, 1.0 / k)


def alpha_vector(setting: str, k: int) -> np.ndarray:
    """Document prior from its setting: a number, 'symmetric' (1/k) or 'asymmetric'."""
    if setting == "symmetric":
        return symmetric_alpha(k)
    if setting == "asymmetric":
        raw = 1.0 / (np.arange(k) + math.sqrt(k))
        return raw / raw.sum()
    return np.full(k, float(setting))


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for positive arguments, in few passes over the array.

    ``digamma(x) = digamma(x + 6) - sum of 1 / (x + i) for i < 6``; the six fractions are
    added up as one, with ``x (x + 5)`` for the product of the outer two.
    """
    y = x + 5.0
    down = y + x
    y *= x
    part = y + 4.0
    part *= y + 6.0
    product = part * y
    y += 5.0
    y *= y - 5.0
    y *= 2.0
    part += y
    down *= part
    down /= product
    z = x + 6.0
    inv = 1.0 / z
    inv2 = np.multiply(inv, inv, out=part)
    series = np.multiply(inv2, -1 / 132, out=y)
    for c in (1 / 240, -1 / 252, 1 / 120, -1 / 12):
        series += c
        series *= inv2
    inv *= 0.5
    down += inv
    series -= down
    np.exp(series, out=series)
    series *= z
    return series


@dataclass
class Block:
    """Documents of similar length side by side: a column for each, a row for each of its terms.

    ``places`` and ``counts`` are rows x documents; a place is an index into ``terms``.  Shorter
    documents fill up their column with counts of zero.
    """
    docs: np.ndarray  # the documents' places in their batch
    terms: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    def only(self, wanted: np.ndarray) -> Block:
        """The block without the documents that are not ``wanted``."""
        if wanted.all():
            return self
        return Block(np.arange(np.count_nonzero(wanted)), self.terms, self.places[:, wanted], self.counts[:, wanted])


class Batch:
    """Documents, dealt by length to blocks that fit into a processor's cache."""

    def __init__(self, ids_list, counts_list):
        self.n_docs = len(ids_list)
        self.blocks = []
        lengths = np.array([len(x) for x in ids_list], dtype=np.int64)
        if not lengths.sum():
            return
        ids = np.concatenate([np.asarray(x, dtype=np.int64) for x in ids_list])
        counts = np.concatenate([np.asarray(x, dtype=float) for x in counts_list])
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")[:np.count_nonzero(lengths)]
        while len(order):
            longest = lengths[order[0]]
            docs, order = np.split(order, [max(1, BLOCK_ENTRIES // longest)])
            row = np.arange(longest)[:, None]
            filled = row < lengths[docs]
            at = starts[docs] + np.where(filled, row, 0)
            terms, places = np.unique(ids[at], return_inverse=True)
            self.blocks.append(Block(docs, terms, places.reshape(at.shape), np.where(filled, counts[at], 0.0)))

    @classmethod
    def of(cls, blocks: list[Block]) -> Batch:
        """A batch of blocks, whose documents are numbered anew from block to block."""
        batch = cls([], [])
        for block in blocks:
            docs = np.arange(batch.n_docs, batch.n_docs + len(block.docs))
            if len(docs):
                batch.blocks.append(Block(docs, block.terms, block.places, block.counts))
                batch.n_docs += len(docs)
        return batch

    def words(self) -> float:
        return float(sum(block.counts.sum() for block in self.blocks))


def _columns(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``table[:, places]`` with neighbouring documents side by side in memory, as all sums go along them."""
    return np.take(table, places, axis=1, mode="clip")


def _beside(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Both tables side by side, the one with fewer rows filled up with zeros."""
    both = np.zeros((max(len(left), len(right)), left.shape[1] + right.shape[1]), right.dtype)
    both[:len(left), :left.shape[1]] = left
    both[:len(right), left.shape[1]:] = right
    return both


def _settle(batch: Batch, beta: np.ndarray, alpha: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """The topic weights of every document of the batch, topics x documents; ``beta`` is topics x terms.

    Most documents stand still after a few iterations and some take many.  As documents leave, those
    of the next block join the ones still on their way, so that no iteration runs for a few documents alone.
    A document's topic weights always add up to the same sum, so that the sum's own
    digamma cancels out and is left to the caller.
    """
    k, alpha = len(alpha), alpha[:, None]
    gamma = np.tile(alpha, batch.n_docs)
    waiting = batch.blocks[::-1]
    docs, left, active = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    places, counts, g = np.zeros((0, 0), np.int64), np.zeros((0, 0)), np.zeros((k, 0))
    while waiting or active.any():
        if np.count_nonzero(active) <= STILL_RUNNING * len(docs):
            on = np.flatnonzero(active)
            docs, left, counts, g = docs[on], left[on], _columns(counts, on), _columns(g, on)
            longest = np.count_nonzero(counts.any(axis=1))
            places, counts = _columns(places[:longest], on), counts[:longest]
            if waiting and (not len(on) or max(longest, len(waiting[-1].counts)) * (len(on) + len(waiting[-1].docs))
                            <= 2 * BLOCK_ENTRIES):
                block = waiting.pop()
                docs, left = np.append(docs, block.docs), np.append(left, np.full(len(block.docs), max_iter))
                places, counts = _beside(places, block.terms[block.places]), _beside(counts, block.counts)
                g = np.hstack([g, alpha + block.counts.sum(axis=0) / k])
            cols, active = _columns(beta, places), np.ones(len(docs), bool)
        th = exp_digamma(g)
        share = np.einsum("kd,knd->nd", th, cols)
        share += EPS
        np.divide(counts, share, out=share)
        new = np.einsum("nd,knd->kd", share, cols)
        new *= th
        new += alpha
        g -= new
        change = np.abs(g, out=g).sum(axis=0)
        g = new
        left -= 1
        still = np.flatnonzero(active & ((change < tol * k) | (left == 0)))
        gamma[:, docs[still]] = g[:, still]
        active[still] = False
    return gamma


def e_step(batch: Batch, exp_elog_beta: np.ndarray, alpha: np.ndarray,
           max_iter: int = 50, tol: float = 1e-3):
    """Variational document parameters of every document of the batch.

    Returns (gamma, exp_elog_theta), both documents x topics.  A document
    stops updating once the mean change of its gamma is below ``tol``.
    """
    gamma = np.ascontiguousarray(_settle(batch, exp_elog_beta, alpha.astype(float), max_iter, tol).T)
    return gamma, exp_digamma(gamma) / exp_digamma(gamma.sum(axis=1, keepdims=True))


def _norms(block: Block, beta: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """How likely each document of the block holds each of its terms."""
    return np.einsum("kd,knd->nd", theta, beta[:, block.places]) + EPS


def topic_stats(batch: Batch, exp_theta: np.ndarray, exp_elog_beta: np.ndarray):
    """Sufficient statistics sum_d n_dw phi_dwk for every term of the batch.

    ``phi_dwk = exp_theta_dk * beta_kw / sum_k exp_theta_dk * beta_kw``.  Returns (term_ids,
    values) with values of shape terms x topics.
    """
    found = [block.terms for block in batch.blocks]
    terms = found[0] if len(found) == 1 else np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
    sums = np.zeros((len(terms), len(exp_elog_beta)))
    for block in batch.blocks:
        beta, theta = exp_elog_beta[:, block.terms], exp_theta[block.docs].T
        share = block.counts / _norms(block, beta, theta)
        places = block.places.ravel()
        own = [np.bincount(places, (share * of_topic).ravel(), len(block.terms)) for of_topic in theta]
        sums[np.searchsorted(terms, block.terms)] += (np.stack(own) * beta).T
    return terms, sums


def doc_bound(batch: Batch, gamma: np.ndarray, exp_theta: np.ndarray, exp_elog_beta: np.ndarray, alpha: np.ndarray) -> float:
    """Per-document part of the variational bound, summed over the batch."""
    if not batch.n_docs:
        return 0.0
    elog_theta = dirichlet_expectation(gamma)
    score = sum(float(np.sum(block.counts * np.log(_norms(block, exp_elog_beta[:, block.terms], exp_theta[block.docs].T))))
                for block in batch.blocks)
    score += float(np.sum((alpha[None, :] - gamma) * elog_theta))
    score += float(np.sum(gammaln(gamma) - gammaln(alpha)[None, :]))
    score += float(np.sum(gammaln(np.full(batch.n_docs, alpha.sum())) - gammaln(gamma.sum(axis=1))))
    return score


def cell_bound(weights: np.ndarray, eta: np.ndarray, totals: np.ndarray) -> float:
    """What terms x topics add to the bound, given each topic's total weight."""
    elog_beta = digamma(weights) - digamma(totals)
    return float(np.sum((eta - weights) * elog_beta + gammaln(weights) - gammaln(eta)))


def topic_bound(lam: np.ndarray, eta: np.ndarray) -> float:
    """Topic-word part of the variational bound."""
    totals = lam.sum(axis=1)
    return cell_bound(lam.T, eta.T, totals) + float(np.sum(gammaln(eta.sum(axis=1)) - gammaln(totals)))


def top_labels(dist: np.ndarray, places: int = 3, threshold: float = 0.1) -> np.ndarray:
    """Up to ``places`` likeliest topics with probability >= threshold; -1 where none.

    Ties go to the lower topic id.
    """
    n, k = dist.shape
    order = np.lexsort((np.tile(np.arange(k), (n, 1)), -dist), axis=1) if n else np.zeros((0, k), int)
    top = order[:, :places]
    probs = np.take_along_axis(dist, top, axis=1) if n else np.zeros((0, places))
    return np.where(probs >= threshold, top, -1)
