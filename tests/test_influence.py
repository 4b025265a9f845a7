"""Account scores against a dense solution, and the links they are based on.  All posts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wordmouth.operators.link_scores import link_scores
from wordmouth.plans.influence import attention_links, opinion_leaders


def dense_scores(links: dict) -> dict:
    names = sorted({x for pair in links for x in pair})
    place, n = {x: i for i, x in enumerate(names)}, len(names)
    moves = np.zeros((n, n))
    for (a, b), times in links.items():
        moves[place[a], place[b]] = times
    given = moves.sum(axis=1, keepdims=True)
    moves = np.where(given > 0, moves / np.maximum(given, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * moves.T, np.full(n, 0.15 / n))
    return dict(zip(names, scores))


def check(spark, links: dict) -> None:
    found = {r.account: r.score for r in link_scores(spark.createDataFrame(
        [(a, b, n) for (a, b), n in links.items()], "source string, target string, n long")).collect()}
    want = dense_scores(links)
    assert found.keys() == want.keys() and sum(found.values()) == pytest.approx(1)
    assert all(found[x] == pytest.approx(want[x], rel=1e-3) for x in want)


def test_scores(spark):
    rng = random.Random(2)
    names = [f"u{i}" for i in range(60)]
    links = {(a, rng.choice(names[:9])): rng.randint(1, 5) for a in names[5:]}
    links |= {tuple(rng.sample(names, 2)): 1 for _ in range(90)} | {("x", "u1"): 1, ("u2", "silent"): 3}
    check(spark, {(a, b): n for (a, b), n in links.items() if a != b})
    check(spark, {("a", "b"): 1, ("b", "c"): 1, ("c", "d"): 2})  # a chain: nothing comes back
    check(spark, {("a", "b"): 1, ("b", "a"): 1, ("c", "a"): 1})  # two that only link to each other


def test_links(spark):
    columns = "tweet_id string, user_id string, is_retweet string, ori_user_id string, is_quoted string, " \
              "quoted_author_id string, is_reply string, reply_to_id string"
    no = ("False", "ORIGINAL", "False", "ORIGINAL", "False", "None")
    posts = [("1", "a", *no), ("2", "b", "True", "a", "True", "c", "True", "1"), ("3", "b", "True", "b", *no[2:]),
             ("4", None, "True", "a", *no[2:]), ("5", "c", "False", "a", "True", "ORIGINAL", "True", "99"),
             ("6", "c", "True", None, *no[2:]), ("7", "a", *no[:4], "True", "4")]
    links = attention_links(spark.createDataFrame(posts, columns)).collect()
    assert sorted(map(tuple, links)) == [("b", "a", 2), ("b", "c", 1)]


def test_leaders_of_a_stored_stream(spark, small):
    rows = opinion_leaders(spark, small).collect()
    assert rows and sum(r.score for r in rows) == pytest.approx(1)
    assert any(r.links == 0 for r in rows) and all(r.fans <= r.links for r in rows)
