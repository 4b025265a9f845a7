"""Stems, stop words, phrases, vocabularies and bags of words."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from wordmouth.functions.porter import stem
from wordmouth.operators import phrases, stems
from wordmouth.operators.stems import remove_words, stem_tokens
from wordmouth.operators.vocabulary import bag_of_words, build_vocabulary, extend_vocabulary

KNOWN_STEMS = {
    "happy": "happi", "really": "realli", "awesome": "awesom", "amazing": "amaz", "lousy": "lousi",
    "perfectly": "perfectli", "exactly": "exactli", "please": "pleas", "very": "veri", "terrible": "terribl",
    "skies": "sky", "dying": "die", "news": "news", "ties": "tie", "tied": "tie", "cried": "cri",
    "caresses": "caress", "ponies": "poni", "agreed": "agre", "hopping": "hop", "falling": "fall",
    "relational": "relat", "generously": "gener", "controll": "control", "by": "by", "a": "a",
}


def test_known_stems():
    for word, want in KNOWN_STEMS.items():
        assert stem(word) == want, word


def test_stem_udf_keeps_order_and_nulls(spark):
    df = spark.createDataFrame([(["happy", "really", "happy"],), ([],), (None,)], "t array<string>")
    got = [r.s for r in df.select(stem_tokens(F.col("t")).alias("s")).collect()]
    assert got == [["happi", "realli", "happi"], [], None]


def test_remove_words_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "b", "a", "The", "b", "the"],)], "t array<string>")
    assert df.select(remove_words(F.col("t"), ["the", "a"]).alias("k")).first().k == ["b", "The", "b"]


def test_phrase_scores_and_merge(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a", "b", "c"]), (3, ["b", "c"])],
                                 "id int, t array<string>")
    scores = {(r.w1, r.w2): r.score for r in phrases.phrase_scores(docs, "t", min_count=1, threshold=0.5).collect()}
    assert abs(scores[("a", "b")] - 5 / 6) < 1e-12 and abs(scores[("b", "c")] - 10 / 9) < 1e-12
    low = phrases.merge_phrases(docs, "t", phrases.phrase_scores(docs, "t", min_count=1, threshold=0.5))
    high = phrases.merge_phrases(docs, "t", phrases.phrase_scores(docs, "t", min_count=1, threshold=1.0))
    assert {r.id: r.t for r in low.collect()}[1] == ["a_b", "c"]
    assert {r.id: r.t for r in high.collect()}[1] == ["a", "b_c"]


def _merge_by_loop(tokens, accepted):
    out, i = [], 0
    while i < len(tokens):
        if i + 1 < len(tokens) and (tokens[i], tokens[i + 1]) in accepted:
            out.append(tokens[i] + "_" + tokens[i + 1])
            i += 2
        else:
            out.append(tokens[i])
            i += 1
    return out


def test_merge_equals_left_to_right_scan(spark):
    import random
    rng = random.Random(7)
    accepted = {("x", "y"), ("y", "x"), ("y", "z"), ("z", "z")}
    docs = [[rng.choice("xyz") for _ in range(rng.randint(0, 12))] for _ in range(200)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id int, t array<string>")
    table = phrases.pair_table(sorted(accepted))
    merged = phrases.merge_tokens_in(df, "t", table, "m")
    got = {r.id: r.m for r in merged.collect()}
    for i, d in enumerate(docs):
        assert got[i] == _merge_by_loop(d, accepted)
        assert "_".join(got[i]).replace("_", " ").split() == d or not d


def test_bucketed_table_finds_every_accepted_pair(spark):
    rows = [(f"a{i}", f"b{i}", 20, 1000.0, True) for i in range(101)] + [("x", "y", 1, 0.0, False)]
    scores = spark.createDataFrame(rows, "w1 string, w2 string, n long, score double, accepted boolean")
    table = phrases.accepted_pairs(scores).first()["_phrases"]
    assert len(table) == 26 and sorted(p for b in table for p in b) == sorted(f"a{i} b{i}" for i in range(101))
    docs = spark.createDataFrame([([f"a{i}", f"b{i}", "x", "y"],) for i in range(101)], "t array<string>")
    merged = phrases.merge_phrases(docs, "t", scores).collect()
    assert all(r.t[0].startswith("a") and r.t[0].count("_") == 1 and r.t[1:] == ["x", "y"] for r in merged)


def test_join_merge_equals_broadcast_merge(spark, monkeypatch):
    import random
    rng = random.Random(11)
    docs = [(k, i, [rng.choice("xyzw") for _ in range(rng.randint(0, 10))]) for k in range(3) for i in range(80)]
    docs.append((0, 999, None))
    df = spark.createDataFrame(docs, "k int, id int, t array<string>")
    scores = phrases.phrase_scores(df, "t", ["k"], min_count=1, threshold=1.0)
    small = {(r.k, r.id): r.t for r in phrases.merge_phrases(df, "t", scores, ["k"]).collect()}
    monkeypatch.setattr(phrases, "BROADCAST_PAIRS_LIMIT", -1)
    large = {(r.k, r.id): r.t for r in phrases.merge_phrases(df, "t", scores, ["k"]).collect()}
    assert small == large and len(small) == len(docs)
    accepted = {(r.k, r.w1, r.w2) for r in scores.where("accepted").collect()}
    for k, i, t in docs:
        if t is not None:
            assert large[(k, i)] == _merge_by_loop(t, {(a, b) for kk, a, b in accepted if kk == k})


def test_phrase_drift_matches_set_differences(spark):
    import datetime as dt
    import random
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    # Hour 4 has no documents; hour 5 is compared with the empty hour 4.
    hours = [0, 1, 2, 3, 5, 6]
    tables = {h: {(a, b) for a in "pqrs" for b in "pqrs" if rng.random() < 0.3} for h in hours}
    rows = [(base + dt.timedelta(hours=h), a, b, 20, 500.0 if (a, b) in tables[h] else 1.0, (a, b) in tables[h])
            for h in hours for a in "pqrs" for b in "pqrs"]
    scores = spark.createDataFrame(rows, "batch_ts timestamp, w1 string, w2 string, n long, score double, "
                                         "accepted boolean")
    docs = spark.createDataFrame([(base + dt.timedelta(hours=h),) for h in hours], "batch_ts timestamp")
    got = {(r.batch_ts, r.w1, r.w2, r.change) for r in phrases.phrase_drift(scores, docs).collect()}
    want = set()
    for h in hours:
        ts, before = base + dt.timedelta(hours=h), tables.get(h - 1, set())
        want |= {(ts, a, b, "appeared") for a, b in tables[h] - before}
        want |= {(ts, a, b, "vanished") for a, b in before - tables[h]}
    assert got == want


def test_vocabulary_build_and_extend(spark):
    docs = spark.createDataFrame([(0, ["b", "a", "b"]), (1, ["c", "a"])], "o int, t array<string>")
    vocab = build_vocabulary(docs, "t", ["o"])
    assert sorted((r.term_id, r.term) for r in vocab.collect()) == [(0, "a"), (1, "b"), (2, "c")]
    more = spark.createDataFrame([(0, ["e", "d", "a"])], "o int, t array<string>")
    ext = extend_vocabulary(vocab, more, "t", ["o"]).collect()
    assert sorted((r.term_id, r.term, r.is_new) for r in ext) == [
        (0, "a", False), (1, "b", False), (2, "c", False), (3, "d", True), (4, "e", True)]
    assert {(r.old_size, r.new_size) for r in ext} == {(3, 5)}


def test_vocabulary_ids_do_not_depend_on_partitioning(spark):
    rows = [(i, [f"w{(i * 7 + j) % 50}" for j in range(5)]) for i in range(300)]
    a = build_vocabulary(spark.createDataFrame(rows, "o int, t array<string>").repartition(1), "t", ["o"])
    b = build_vocabulary(spark.createDataFrame(rows, "o int, t array<string>").repartition(7), "t", ["o"])
    assert sorted(a.collect()) == sorted(b.collect())


def test_bag_of_words_keeps_empty_documents(spark):
    vocab = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "term_id int, term string")
    docs = spark.createDataFrame([(1, ["b", "z", "b", "a"]), (2, ["z"]), (3, [])], "id int, t array<string>")
    got = {r.id: ([(x.term_id, x.n) for x in r.bow], r.length) for r in bag_of_words(docs, "id", "t", vocab).collect()}
    assert got == {1: ([(0, 1), (1, 2)], 3), 2: ([], 0), 3: ([], 0)}


def test_phrase_scoring_reads_the_documents_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    docs = spark.createDataFrame([(["a", "b", "a"],)] * 12 + [(["b"],), ([],)], "toks array<string>")
    scores = phrases.phrase_scores(docs.mapInPandas(count, docs.schema), "toks", threshold=0.1).collect()
    # Two words and two pairs; a comes 24 times, b 13 times.
    assert {(r.w1, r.w2, r.n, round(r.score, 6), r.accepted) for r in scores} == {
        ("a", "b", 12, round(2 / (24 * 13) * 4, 6), False), ("b", "a", 12, round(2 / (24 * 13) * 4, 6), False)}
    assert read.value == 14


def test_stems_of_a_slice_of_lists_with_nulls():
    lists = pa.array([["cats"], ["running", "cats"], None, [], ["running", None]])[1:]
    assert stems.stem_lists(lists).to_pylist() == [["run", "cat"], None, [], ["run", None]]
