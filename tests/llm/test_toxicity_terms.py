"""Which word beginnings the toxicity lexicon learns."""

from __future__ import annotations

from wordmouth.llm.toxicity import telling_starts


def test_a_word_repeated_in_one_toxic_text_is_not_learnt(spark):
    # Made up for the test: "grumbold" is the insult, "harbour" an ordinary word.
    rows = [(f"you grumbold number{i} " + ("harbour " * 400 if i == 0 else "harbour " if i < 4 else ""), 1)
            for i in range(10)]
    rows += [(f"ships number{i} leave " * 10 + ("harbour" if i % 2 else "early"), 0) for i in range(40)]
    learnt = telling_starts(spark.createDataFrame(rows, "text string, label int"))
    assert "grumbold" in learnt and "harbour" not in learnt


def test_nothing_is_learnt_without_toxic_texts(spark):
    assert telling_starts(spark.createDataFrame([("calm words", 0)], "text string, label int")) == {}
    assert telling_starts(spark.createDataFrame([], "text string, label int")) == {}
