"""Stemming and stop-word removal of token arrays.

Stop words are a set built from the (fixed, size-checked) word lists, removed
with ``filter`` so that order and repeats of the other tokens stay.  Stems come
from an Arrow UDF over whole token arrays: every distinct token of a batch is
stemmed once, so the cost follows the number of distinct tokens, and no shuffle
is needed to bring stems back to their documents.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmouth.functions.porter import stem

# Largest word list placed into a plan as a set of literals.
WORD_LIST_LIMIT = 100_000


def word_list(word_lists: DataFrame, names: list[str]) -> list[str]:
    """Words of the named lists (size-checked before reaching the driver)."""
    rows = (word_lists.where(F.col("list_name").isin(names)).select("word").distinct()
            .limit(WORD_LIST_LIMIT + 1).collect())
    if len(rows) > WORD_LIST_LIMIT:
        raise ValueError("word list too large to use as a literal")
    return sorted(r["word"] for r in rows if r["word"] is not None)


def remove_words(tokens: Column, words: list[str]) -> Column:
    """Tokens not equal (case-sensitively) to any listed word, order and repeats kept."""
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def stem_lists(lists: pa.ListArray) -> pa.ListArray:
    """Porter stem of every token of every list (nulls stay null)."""
    tokens = lists.flatten().dictionary_encode()
    stems = pa.array([stem(t) for t in tokens.dictionary.to_pylist()], pa.string())
    ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(lists), 0))
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())])
    return pa.ListArray.from_arrays(offsets, stems.take(tokens.indices), mask=lists.is_null())


@F.arrow_udf(T.ArrayType(T.StringType()))
def stem_tokens(tokens: pa.Array) -> pa.Array:
    return stem_lists(tokens)


@F.pandas_udf(T.StringType())
def stem_word(words: pd.Series) -> pd.Series:
    return words.map(lambda w: None if w is None else stem(w))
