"""The English Porter (1980) stemmer in its common extended form.

A pure function of one lower-case word.  It is applied to token arrays by
:mod:`wordmouth.operators.stems` inside Arrow batches, memoised per worker, so
every distinct token is stemmed once per Python worker.

The extended form differs from the 1980 paper in a few places: words of one
or two letters are returned unchanged; a handful of irregular forms are looked
up; four-letter words in -ies or -ied end in -ie; a final y becomes i only
after a consonant that is not the first letter; -fulli and -logi are shortened
too, and -alli before any other ending; and a two-letter vowel-consonant stem counts as a short syllable.
"""

from __future__ import annotations

# Words that the rules would get wrong, with their stems.
IRREGULAR = {
    "sky": "sky", "skies": "sky",
    "dying": "die", "lying": "lie", "tying": "tie",
    "news": "news", "howe": "howe",
    "inning": "inning", "innings": "inning",
    "outing": "outing", "outings": "outing",
    "canning": "canning", "cannings": "canning",
    "proceed": "proceed", "exceed": "exceed", "succeed": "succeed",
}

# Endings and what takes their place, for the second, third and fourth step of the published algorithm.
COMPOUND_ENDINGS = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize", "bli": "ble",
    "entli": "ent", "eli": "e", "ousli": "ous", "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al",
    "iveness": "ive", "fulness": "ful", "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble",
    "fulli": "ful",
}
ADJECTIVE_ENDINGS = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
LAST_ENDINGS = dict.fromkeys(
    ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou", "ism", "ate", "iti",
     "ous", "ive", "ize"], "")
LONGEST_ENDING = 7


def letter_kinds(word: str) -> str:
    """The word with v for each vowel and c for each consonant; y is a vowel after a consonant."""
    kinds = ""
    for letter in word:
        kinds += "v" if letter in "aeiou" or letter == "y" and kinds.endswith("c") else "c"
    return kinds


def measure(stem: str) -> int:
    """How often a consonant follows a vowel in ``stem``: roughly, its syllables."""
    return letter_kinds(stem).count("vc")


def ends_in_short_syllable(stem: str) -> bool:
    kinds = letter_kinds(stem)
    return kinds == "vc" or kinds.endswith("cvc") and stem[-1] not in "wxy"


def with_ending_replaced(word: str, endings: dict[str, str], longer_than: int) -> str:
    """Replace the longest ending that is listed, if what stands before it measures more than ``longer_than``."""
    for size in range(min(LONGEST_ENDING, len(word)), 0, -1):
        stem, ending = word[:-size], word[-size:]
        if ending in endings:
            if ending == "ion" and not stem.endswith(("s", "t")):
                return word
            return stem + endings[ending] if measure(stem) > longer_than else word
    return word


def singular(word: str) -> str:
    if word.endswith("ies"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("sses"):
        return word[:-2]
    return word[:-1] if word.endswith("s") and not word.endswith("ss") else word


def present(word: str) -> str:
    """Take off -ed and -ing, and restore the e or single consonant that the verb had without them."""
    if word.endswith("ied"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("eed"):
        return word[:-1] if measure(word[:-3]) else word
    verb = word[:-2] if word.endswith("ed") else word[:-3] if word.endswith("ing") else ""
    kinds = letter_kinds(verb)
    if "v" not in kinds:
        return word
    if verb.endswith(("at", "bl", "iz")):
        return verb + "e"
    if kinds.endswith("c") and verb[-2:] == 2 * verb[-1]:
        return verb if verb[-1] in "lsz" else verb[:-1]
    return verb + "e" if measure(verb) == 1 and ends_in_short_syllable(verb) else verb


def without_final_letter(word: str) -> str:
    """Take off a silent e, then one l of a final double l."""
    if word.endswith("e"):
        size = measure(word[:-1])
        if size > 1 or size == 1 and not ends_in_short_syllable(word[:-1]):
            word = word[:-1]
    return word[:-1] if word.endswith("ll") and measure(word[:-1]) > 1 else word


def stem_by_rules(word: str) -> str:
    word = present(singular(word))
    if len(word) > 2 and word.endswith("y") and letter_kinds(word)[-2] == "c":
        word = word[:-1] + "i"
    if word.endswith("logi"):
        word = word[:-1] if measure(word[:-3]) else word
    else:
        if word.endswith("alli") and measure(word[:-4]):
            word = word[:-2]
        word = with_ending_replaced(word, COMPOUND_ENDINGS, 0)
    word = with_ending_replaced(word, ADJECTIVE_ENDINGS, 0)
    return without_final_letter(with_ending_replaced(word, LAST_ENDINGS, 1))


# Stems already worked out in this Python worker, bounded in size.
_MEMO: dict[str, str] = {}
_MEMO_LIMIT = 200_000


def stem(word: str) -> str:
    """Porter stem of one word (lower-cased first)."""
    found = _MEMO.get(word)
    if found is None:
        lower = word.lower()
        found = IRREGULAR.get(lower) or (stem_by_rules(lower) if len(lower) > 2 else lower)
        if len(_MEMO) < _MEMO_LIMIT:
            _MEMO[word] = found
    return found
