"""Text normalisation and tokenisation as Spark column expressions.

Every function maps a ``Column`` to a ``Column`` and runs inside the JVM, so
the whole cleaning chain fuses into one projection of whole-stage code.
Whitespace is Unicode white space throughout (``(?U)`` patterns).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points from U+24C2 up to the last one: emoji, pictographs and also CJK text.
SYMBOL_RANGE = r"[\x{24C2}-\x{10FFFF}]+"

# Marks removed before lower-casing, matching case, in this order.
TEXT_MARKS = ["VIDEO:", "AUDIO:", "&amp", "RT @"]

# Contraction rewrites, applied in this order; ASCII apostrophe only.
CONTRACTIONS = [
    ("won't", "will not"),
    ("can't", "can not"),
    ("n't", " not"),
    ("'re", " are"),
    ("'s", " is"),
    ("'d", " would"),
    ("'ll", " will"),
    ("'t", " not"),
    ("'ve", " have"),
    ("'m", " am"),
]

# ASCII punctuation except '^', then the extra symbols that also become spaces.
ASCII_PUNCTUATION_KEPT_OUT = "!\"#$%&'()*+,-./:;<=>?@[\\]_`{|}~"
EXTRA_PUNCTUATION = "¥•₹€£—–→⇢“”’"

# Words that tokenisation splits after their third letter.
SPLIT_WORDS = ["cannot", "gimme", "gonna", "gotta", "lemme", "wanna"]
# Quote marks that always stand as tokens of their own.
STANDALONE_MARKS = "«»‘„"


def _char_class(chars: str) -> str:
    escaped = "".join("\\" + c if c in "\\[]^-&" else c for c in chars)
    return "[" + escaped + "]"


PUNCTUATION_CLASS = _char_class(ASCII_PUNCTUATION_KEPT_OUT + EXTRA_PUNCTUATION)


def _literal_replace(col: Column, search: str, replacement: str) -> Column:
    return F.replace(col, F.lit(search), F.lit(replacement))


def strip_symbols(col: Column) -> Column:
    """Each run of characters from U+24C2 upward becomes one space."""
    return F.regexp_replace(col, SYMBOL_RANGE, " ")


def strip_urls(col: Column) -> Column:
    """Delete lower-case 'http' and the run of non-space characters after it."""
    return F.regexp_replace(col, r"(?U)http\S+", "")


def strip_marks(col: Column) -> Column:
    for mark in TEXT_MARKS:
        col = _literal_replace(col, mark, "")
    return col


def expand_contractions(col: Column) -> Column:
    for search, replacement in CONTRACTIONS:
        col = _literal_replace(col, search, replacement)
    return col


def strip_punctuation(col: Column) -> Column:
    """Every listed punctuation character becomes a space ('^' survives)."""
    return F.regexp_replace(col, PUNCTUATION_CLASS, " ")


def strip_single_letters(col: Column) -> Column:
    """A lone ASCII letter between white space becomes one space; matches do not overlap."""
    return F.regexp_replace(col, r"(?U)\s+[a-zA-Z]\s+", " ")


def strip_numbers(col: Column) -> Column:
    """Digit runs that stand alone as words become a space; 'p50' and '5g' stay."""
    # Looking for a digit first is much faster than looking for a word boundary at every character.
    return F.regexp_replace(col, r"(?U)(?=\d)\b\d+\b", " ")


def squeeze_spaces(col: Column) -> Column:
    """Each white-space run becomes one space.  No trimming."""
    return F.regexp_replace(col, r"(?U)\s+", " ")


def clean_text(col: Column) -> Column:
    """The full cleaning chain for labelling, in its defining order."""
    col = strip_symbols(col)
    col = strip_urls(col)
    col = strip_marks(col)
    col = F.lower(col)
    col = expand_contractions(col)
    col = strip_punctuation(col)
    col = strip_single_letters(col)
    col = strip_numbers(col)
    return squeeze_spaces(col)


def tokenize(col: Column) -> Column:
    """Word tokens of cleaned text: runs of non-space characters.

    'cannot', 'gimme', 'gonna', 'gotta', 'lemme' and 'wanna' split after their
    third letter, and each of « » ‘ „ is a token of its own.  Text that holds
    only spaces gives an empty array.
    """
    initials = "".join(sorted({w[0] for w in SPLIT_WORDS}))
    splits = "|".join(w[:3] + "(?=" + w[3:] + r"\b)" for w in SPLIT_WORDS)
    col = F.regexp_replace(col, f"(?U)(?=[{initials}])\\b(?:{splits})", "$0 ")
    col = F.regexp_replace(col, _char_class(STANDALONE_MARKS), " $0 ")
    return F.regexp_extract_all(col, F.lit(r"(?U)\S+"), 0)


def review_text(title: Column, body: Column) -> Column:
    """Text of a review: its title, one space, its body."""
    return F.concat(title, F.lit(" "), body)


def contains_all(col: Column, keywords: list[str]) -> Column:
    """True when the text holds every keyword as a substring, case ignored."""
    lowered = F.lower(col)
    cond = F.lit(True)
    for word in keywords:
        cond = cond & (F.instr(lowered, word.lower()) > 0)
    return cond


def words_of(col: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(col), F.lit(r"[\p{L}\p{N}]+"), 0)


def mentions_any_word(col: Column, terms: list[str]) -> Column:
    """True when one of ``terms`` equals a whole word of the text, case ignored."""
    lit_terms = F.array(*[F.lit(t.lower()) for t in terms])
    return F.coalesce(F.arrays_overlap(words_of(col), lit_terms), F.lit(False))
