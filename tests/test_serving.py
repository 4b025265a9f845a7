"""Serving rules, publication, reply chains and the raw line round trip."""

from __future__ import annotations

import tempfile

from wordmouth.plans import labels
from wordmouth.sources.tables import read_table


def test_publishing_twice_equals_once(spark, small):
    labelled = labels.labelled_rows(spark, small).persist()
    path = tempfile.mkdtemp(prefix="serving-")
    stored = read_table(spark, small, "published_posts").select("tweet_id")
    first = labels.append_serving(spark, labelled, f"{path}/t", f"{path}/q", stored)
    n1 = spark.read.parquet(f"{path}/t").count()
    again = spark.read.parquet(f"{path}/t").select("tweet_id").unionByName(stored)
    second = labels.append_serving(spark, labelled, f"{path}/t", f"{path}/q", again)
    n2 = spark.read.parquet(f"{path}/t").count()
    assert first == "ok" and second == "insufficient data" and n1 == n2
    ids = spark.read.parquet(f"{path}/t").select("tweet_id")
    assert ids.distinct().count() == n1
    assert ids.join(stored, "tweet_id").count() == 0


def _chains_by_loop(edges):
    parent = dict(edges)
    out = {}
    for node in parent:
        seen, cur, depth = set(), node, 0
        while parent.get(cur) is not None and cur not in seen:
            seen.add(cur)
            cur = parent[cur]
            depth += 1
        out[node] = (None, None) if parent.get(cur) is not None else (cur, depth)
    return out
