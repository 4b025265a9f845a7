"""Document operators against plain Python on small made-up texts.

The personal data, insults and corrupted texts are invented for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wordmouth.llm import (bpe, exact_duplicates, mixture, personal_data, quality_model, quality_rules,
                           repeated_passages, shards, similar_documents, texts, toxicity)

SCHEMA = "doc_id long, text string, source string, row string, size string, score string"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=3)) for _ in range(n)]


def table(spark, rows: list, tmp_path=None):
    """Documents with columns named like the operators' own; stored when a path is given."""
    docs = spark.createDataFrame([(i, t, s, "x", "y", "z") for i, t, s in rows], SCHEMA).repartition(3, "doc_id")
    if tmp_path is None:
        return docs
    docs.write.parquet(str(tmp_path / "docs"))
    return spark.read.parquet(str(tmp_path / "docs"))


@pytest.fixture(scope="module")
def rows() -> list:
    """Distinct texts, copies, near copies, shared passages, nulls, blanks and a very long text."""
    rng = random.Random(5)
    passage, base = words(rng, 30), words(rng, 120)
    texts = [" ".join(words(rng, rng.randint(1, 90))) for _ in range(40)]
    texts += [texts[3], texts[3].replace(" ", " \n\t"), "", None, " \t", "one", "ONE", "word " * 400]
    for _ in range(25):
        near = list(base)
        for _ in range(rng.randint(0, 6)):
            near[rng.randrange(120)] = "new" + str(rng.randrange(99))
        texts.append(" ".join(near))
        texts.append(" ".join(words(rng, 15) + passage + words(rng, 9)))
    texts.append(" ".join(words(rng, 30_000)))
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, rng.choice(["a", "b", "ä", None])) for i, t in zip(ids, texts)]


def test_exact_duplicates(spark, rows, tmp_path):
    groups: dict = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(i)
    want = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    docs = table(spark, rows, tmp_path)
    got = exact_duplicates.mark_duplicates(docs, ways=2).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
    kept = exact_duplicates.drop_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {min(ids) for ids in groups.values()}


def test_rows_keep_their_numbers_when_scans_split_anew(spark, tmp_path):
    data = [(i, f"text {i // 2} " * 9, "a") for i in range(60)]
    spark.createDataFrame([(i, t, s, "x", "y", "z") for i, t, s in data], SCHEMA).repartition(12).write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    setting = "spark.sql.files.openCostInBytes"
    spark.conf.set(setting, "1")  # many files a task
    try:
        table_of_rows = texts.numbered(docs)
        before = {r.row: r.doc_id for r in table_of_rows.collect()}
        results = [exact_duplicates.drop_duplicates(docs), similar_documents.drop_similar(docs)]
        mix = mixture.mixed_documents(docs, [1.0], share=0.5)
        want = {r.doc_id for r in mixture.mix_sources(docs, [1.0], share=0.5).where("times > 0").collect()}
        spark.conf.set(setting, str(2 ** 30))  # one file a task
        assert {r.row: r.doc_id for r in table_of_rows.collect()} == before
        for kept in results:
            assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 60, 2))
        assert {r.doc_id for r in mix.collect()} == want
    finally:
        spark.conf.unset(setting)


def test_repeated_rows_and_null_ids_keep_one(spark):
    docs = table(spark, [(1, "a", None), (1, "a", None), (None, "a", None), (None, "b", None), (None, "b", None)])
    got = exact_duplicates.mark_duplicates(docs).where("kept").collect()
    assert sorted((str(r.keep_id), r.group_size) for r in got) == [("1", 3), ("None", 2)]


def test_shards(spark, rows):
    got = shards.assign_shards(table(spark, rows[:-1]), 5).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) - 1 and set(sizes.index) == set(range(5))
    assert sizes.max() - sizes.min() <= 2 * got["size"].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard")["slot"])
    assert got.set_index("doc_id")["size"].to_dict() == {i: 16 + len((t or "").encode()) for i, t, _ in rows[:-1]}


def test_mixture_meets_targets(spark, rows):
    docs = table(spark, rows[:-1])
    got = mixture.mix_sources(docs, [5.0, 2.0, 1.0]).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    again = mixture.mix_sources(docs.repartition(2), [5.0, 2.0, 1.0]).toPandas()
    assert again.set_index("doc_id")["times"].to_dict() == got.set_index("doc_id")["times"].to_dict()
    sources = got.groupby("source", dropna=False)
    targets = {s: g["target"].iloc[0] for s, g in sources}
    assert sum(targets.values()) == pytest.approx(1.5 * got["size"].sum())
    assert got["times"].between(0, 2).all()
    for _, g in sources:
        assert g["target"].iloc[0] <= 2 * g["size"].sum() + 1e-6
        assert abs((g["size"] * g["times"]).sum() - g["target"].iloc[0]) <= g["size"].max()


def shared_out(sizes: dict, weights: list, share: float, most: float) -> dict:
    """The words of each source, given out by weight among those that can still take some."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    taken, full, left = dict.fromkeys(sizes, 0.0), set(), share * sum(sizes.values())
    while len(full) < len(sizes):
        rate = (left - sum(taken[s] for s in full)) / sum(weight[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and rate * weight[s] > most * sizes[s] + 1e-9}
        taken.update({s: most * sizes[s] if s in over else rate * weight[s] for s in sizes if s not in full})
        if not over:
            break
        full |= over
    return taken


@pytest.mark.parametrize("sizes", [
    {"a": 500, "b": 200}, {"a": 50, "b": 20, "c": 10, "d": 50, "e": 20}, {"a": 5, "b": 90, "ä": 7, None: 40},
    {"a": 3, "b": 0}, {"a": 30, "b": 200, "c": 100, "d": 300}])
def test_mixture_targets_match_brute_force(spark, monkeypatch, sizes):
    docs = [(i, "w " * 5, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 5))]
    docs += [(10_000 + i, "w " * (n % 5), s) for i, (s, n) in enumerate(sizes.items())]
    want = shared_out(sizes, [5.0, 2.0, 1.0], 1.5, 2.0)
    taken = {}
    for most_sources in (100_000, 1):  # broadcast, or dealt out in shares
        monkeypatch.setattr(mixture, "MOST_SOURCES", most_sources)
        got = mixture.mix_sources(table(spark, docs), [5.0, 2.0, 1.0]).toPandas().set_index("doc_id")
        source = {i: s for i, _, s in docs}
        for s, n in sizes.items():
            own = got[[source[i] == s for i in got.index]]
            assert own["target"].iloc[0] == pytest.approx(want[s]) and own["source_size"].iloc[0] == n
            assert abs((own["size"] * own["times"]).sum() - want[s]) <= 5 and own["times"].max() <= 2
        assert taken.setdefault("times", got["times"].to_dict()) == got["times"].to_dict()


def test_repeated_passages(spark, rows, tmp_path):
    seen: set = set()
    want = {}
    for i, text, _ in sorted(rows):
        w = (text or "").split()
        gone = set()
        for a in range(len(w) - 19):
            window = tuple(w[a:a + 20])
            gone |= set(range(a, a + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = repeated_passages.remove_repeats(table(spark, rows, tmp_path)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want


def test_similar_documents(spark, rows, tmp_path):
    sets = {}
    for i, text, _ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    docs = table(spark, rows, tmp_path)
    got = similar_documents.group_similar(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = similar_documents.drop_similar(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_large_families_are_divided_without_losing_links(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    data = []
    for family in range(3):  # chains: only neighbours are similar
        text = words(rng, 100)
        for _ in range(60):
            text = text[:]
            text[rng.randrange(100)] = "new" + str(rng.randrange(10 ** 6))
            data.append((len(data), " ".join(["same"] * 6 + text), None))
    docs = table(spark, data, tmp_path)
    whole = {r.doc_id: r.component_id for r in similar_documents.group_similar(docs).collect()}
    assert set(whole.values()) == {0, 60, 120}
    monkeypatch.setattr(similar_documents, "MOST_SETS", 5)
    monkeypatch.setattr(similar_documents, "LEADERS", 1)
    assert {r.doc_id: r.component_id for r in similar_documents.group_similar(docs).collect()} == whole
    members = spark.range(1000).select(F.lit(7).cast("long").alias("block"), F.xxhash64("id").alias("set_id"))
    parts = similar_documents.dealt(members, similar_documents.large_blocks(members), F.lit(False))
    assert parts.count() == 1000 and parts.groupBy("part").count().agg(F.max("count")).first()[0] < 25


def test_pairs_in_different_parts_of_a_block_are_linked(spark, tmp_path, monkeypatch):
    rng = random.Random(9)
    data = []
    for _ in range(150):  # pairs just above the threshold; all texts share an opening and so a block
        a, b = words(rng, 60), words(rng, 8)
        opening = ["same"] * 5 + ["start"] * 9
        data += [(len(data), " ".join(opening + a), None), (len(data) + 1, " ".join(opening + a[:-8] + b), None)]
    monkeypatch.setattr(similar_documents, "MOST_SETS", 16)
    monkeypatch.setattr(similar_documents, "LEADERS", 1)
    got = similar_documents.group_similar(table(spark, data, tmp_path)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(300)}


def test_tree_finds_every_similar_point():
    rng = np.random.default_rng(1)
    points = rng.poisson(3, (300, 16)).astype(np.uint16)
    points[150:] = points[:150] + rng.poisson(0.2, (150, 16)).astype(np.uint16)
    sizes = points.sum(axis=1).astype(np.int64)
    tree = similar_documents.RTree(points, sizes, fan=4)
    for i in range(0, 300, 7):
        shared = np.minimum(points, points[i]).sum(axis=1)
        fits = 175 * shared >= 75 * (sizes + sizes[i])
        assert set(np.flatnonzero(fits)) <= set(tree.near(points[i], sizes[i], 75))


def test_open_sets_of_a_block_are_chosen_once(monkeypatch):
    """Blocks with one open set each, cut by batches; it is marked with the set like it in another component."""
    point = similar_documents.point_of(np.arange(9, dtype=np.uint64), 16).tobytes()
    rows = pd.DataFrame([(block, -1, 0, 10 * block + i, 9, i // 2, np.array([block]), point) for block in range(4) for i in range(3)],
                        columns=["block", "part", "guest", "set_id", "n_shingles", "component", "blocks", "point"])
    calls, choose = [], similar_documents.open_sets
    monkeypatch.setattr(similar_documents, "open_sets", lambda block: calls.append(1) or choose(block))
    find = similar_documents.in_blocks(similar_documents.marked_sets, 75, ["block", "part", "guest", "set_id"])
    marks = pd.concat(find(iter([rows[:5], rows[5:]])))
    assert sorted(marks["set_id"]) == sorted(rows["set_id"]) and len(calls) == 4


def test_shingles_are_sorted_and_distinct():
    for text in ("", "a b", "a b c d e", "a b c d e f " * 9):
        found = similar_documents.shingles(text)
        assert found.dtype == np.uint64 and (found[1:] > found[:-1]).all()
        assert len(found) == (6 if len(text) > 12 else min(1, len(text)))


def test_personal_data(spark):
    texts = {1: "é mail me: a.b@mail.example.com, or +1 (499) 555-6503.", 2: "card 4111 1111 1111 1111 not 4111111111111112",
             3: "at 10.0.0.255 not 10.0.0.256", 4: "IBAN DE89370400440532013000", 5: "phone 555-010-9999 id 555-010-9998",
             6: None, 7: "", 8: "7" * 50_000 + " " + "a" * 50_000, 9: "x@y.zz " * 300}
    found = personal_data.find_personal_data(table(spark, [(i, t, None) for i, t in texts.items()]))
    got = {r.doc_id: [(s.kind, (texts[r.doc_id] or "")[s.start:s.end]) for s in r.found] for r in found.collect()}
    assert got[1] == [("email", "a.b@mail.example.com"), ("phone", "+1 (499) 555-6503")]
    assert got[2] == [("card", "4111 1111 1111 1111")]
    assert got[3] == [("ip", "10.0.0.255")]
    assert got[4] == [("iban", "DE89370400440532013000")]
    assert ("local_phone", "555-010-9999") in got[5]
    assert got[6] == got[7] == got[8] == [] and got[9] == [("email", "x@y.zz")] * 300


def test_account_numbers_end_before_the_next_word(spark):
    # Made up for the test, like all account numbers here.
    accounts = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT611904300234573201", "NO93 8601 1117 947",
                "GB29 NWBK 6016 1331 9268 19"]
    data = {i: f"to {account} {word}" for i, (account, word) in enumerate(
        (a, w) for a in accounts for w in ("BIC", "2027", "EUR 20", "", "now"))}
    found = personal_data.find_personal_data(table(spark, [(i, t, None) for i, t in data.items()]))
    got = {r.doc_id: [data[r.doc_id][s.start:s.end] for s in r.found if s.kind == "iban"] for r in found.collect()}
    assert got == {i: [accounts[i // 5]] for i in data}


def test_rule_statistics():
    text = "a b c d\na b c e\n\na b c d\n#x $"
    counts, _ = quality_rules.rule_statistics(text)
    w = text.split()
    windows = list(zip(w, w[1:], w[2:]))
    often = Counter(windows)
    covered = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
    assert counts == [14, 15, 2, 1, len(covered)]
    assert quality_rules.rule_statistics("")[0] == [0] * 5


def test_byte_pairs_match_the_library():
    from tokenizers import Tokenizer

    path = bpe.tokenizer_file("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), bpe.Vocabulary.read(path).encoder()
    rng = random.Random(2)
    texts = ["", " ", "it's  we'll\n\n x\t", "<|endoftext|>a <|endoftext|>", "a" * 3000, "日本語 🎉 ñ", "\x00 　 x"]
    texts += ["".join(rng.choices("aben th\n.é1's", k=rng.randint(1, 60))) for _ in range(500)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_models_on_held_out_rows(spark):
    rng = random.Random(4)
    texts, bad, toxic = {}, {}, {}
    for i in range(400):
        bad[i], toxic[i] = i % 5 == 0, i % 7 == 0
        w = [x + "$#" if bad[i] else x for x in words(rng, 80)]
        if toxic[i]:
            w[10:10] = ["1d10t", "grumpf" + rng.choice("abc"), "grumpfo"]
        texts[i] = " ".join(w)
    docs = table(spark, [(i, t, None) for i, t in texts.items()] + [(999, None, None)])
    labels = spark.createDataFrame([(i, int(not bad[i]), int(toxic[i])) for i in range(300)],
                                   "doc_id long, quality int, toxic int")
    machine = quality_model.fit_machine(docs, labels)
    scores = {r.doc_id: r.score for r in quality_model.quality(docs, machine).collect()}
    assert np.mean([(scores[i] < 0.5) == bad[i] for i in range(300, 400)]) > 0.95 and 0 <= scores[999] <= 1
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, toxicity.fit_lexicon(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == toxic[i] for i in range(300, 400)]) > 0.95 and scores[999] < 0.5
    forest = quality_rules.fit_forest(docs, labels)
    judged = quality_rules.judge_documents(docs, forest, "score")
    assert judged.columns == docs.columns
    kept = {r.doc_id: r.k for r in judged.select("doc_id", F.col("score.kept").alias("k")).collect()}
    assert np.mean([kept[i] for i in range(300, 400) if not bad[i]]) > 0.95 and not kept[999]


def test_exceptions_and_lookalikes():
    lexicon = toxicity.Lexicon(toxicity.LEXICON, toxicity.EXCEPTIONS)
    automaton, fold = lexicon.automaton(), toxicity.Folding()
    weight = lambda text: toxicity.toxic_weight(text.translate(fold), automaton)
    assert weight("the trash can") == 0 < weight("you trash")
    assert weight("іdіоt") == weight("1D10T") == weight("idiot") > 0  # the first is written in Cyrillic
    assert weight("unstupid") == 0


def test_empty_tables(spark):
    docs = table(spark, [(1, "a", "b")]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [exact_duplicates.mark_duplicates(docs), shards.assign_shards(docs, 4), mixture.mix_sources(docs, [1.0]),
               repeated_passages.remove_repeats(docs), similar_documents.group_similar(docs),
               personal_data.find_personal_data(docs), quality_model.quality(docs, quality_model.fit_machine(docs, labels)),
               toxicity.toxicity(docs, toxicity.fit_lexicon(docs, labels)),
               quality_rules.judge_documents(docs, quality_rules.fit_forest(docs, labels)),
               bpe.encode_texts(docs, bpe.Vocabulary.read(bpe.tokenizer_file("byte_bpe_50k.json")))]
    assert [df.count() for df in results] == [0] * len(results)
