"""Personal data in texts, found with regular expressions, checksums and context.

A regular expression per kind proposes spans, a validator (number range, Luhn,
mod-97, digit count) confirms them, and words close by raise the score of kinds
that look like ordinary numbers.  Everything is built from Spark expressions.
The expressions match what their plain forms in the comments match, but never
give characters back, so a very long run of digits or letters takes linear time.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmouth.llm.texts import whole_text

#: Characters before and after a span in which context words count.
CONTEXT = 40
#: Spans scoring less are dropped.
LEAST_SCORE = 0.5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """True if a string of digits passes the Luhn check."""
    def doubled(i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit < 5, digit * 2).otherwise(digit * 2 - 9)
    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda total, i: total + doubled(i)) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """True if an international bank account number leaves 1 when divided by 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is proposed, confirmed and scored."""

    name: str
    pattern: str
    hint: str  # a quick pattern that every text with a match has
    valid: Callable[[Column], Column]
    score: float
    context: str = ""  # words that add 0.4 to the score


def n_digits(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(digits(value)).between(low, high)


#: Countries by the number of characters in their bank account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def account_pattern() -> str:
    """Account numbers, plain or in groups of four, that end where their country's end."""
    def of_length(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        end = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{end}"
    numbers = "|".join(of_length(*item) for item in ACCOUNT_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{numbers})(?![A-Za-z0-9])"


BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", lambda value: F.lit(True), 0.9),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), each number at most 255
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         r"[0-9]\.[0-9]", lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), 0.7),
    # [0-9]([\x20-]?[0-9])+, 14 to 19 digits that pass the Luhn check
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]{4}|[0-9][\x20-][0-9]",
         lambda value: n_digits(14, 19)(value) & luhn_valid(digits(value)), 0.8, "card|credit|visa|karte|carte"),
    # \+[0-9][\x20().0-9-]+[0-9], 10 to 15 digits
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", n_digits(10, 15), 0.8, "phone|tel|call|mobile"),
    Kind("iban", account_pattern(), "[A-Z]{2}[0-9]{2}", mod97_valid, 0.9, "iban|account|bank|konto|compte|cuenta"),
    # A number without a country code is personal only where a word says so.
    Kind("local_phone", r"(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z-])",
         r"[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}", n_digits(10, 10), 0.2, "phone|tel|call|mobile|fax"),
    Kind("national_id", r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
         "[0-9]{3}-[0-9]{2}-[0-9]{4}", n_digits(9, 9), 0.2, "ssn|social security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")



def spans_of(kind: Kind, rank: int, matches: Column, gaps: Column) -> Column:
    """The confirmed spans of one kind; offsets count code points, the end is exclusive.

    ``matches`` and the texts between them, ``gaps``, alternate: their lengths
    add up to the positions.
    """
    pieces = F.arrays_zip(gaps.alias("gap"), matches.alias("match"),
                          F.slice(gaps, F.lit(2), F.size(gaps)).alias("next"))
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string,score:double>>)")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        score = F.lit(kind.score)
        if kind.context:
            near = F.concat_ws(" ", F.right(piece["gap"], F.lit(CONTEXT)), F.left(piece["next"], F.lit(CONTEXT)))
            score = F.least(F.lit(1.0), score + F.when(near.rlike(rf"(?i)\b(?:{kind.context})"), 0.4).otherwise(0.0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score"))
        found = kind.valid(piece["match"]) & (score >= LEAST_SCORE)
        return F.struct(end.alias("at"), F.when(found, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    placed = F.aggregate(F.filter(pieces, lambda piece: piece["match"].isNotNull()),
                         F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(F.size(matches) > 0, placed).otherwise(none)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """One row per document: doc_id and ``found``, its spans by start and kind.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A span
    has start, rank (of its kind), end, kind and score.  Within a kind, matches
    are taken from the left and don't overlap; those that fail their validator
    are dropped.  Null and empty texts have no spans; repeated rows each return
    their own.
    """
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    matched = texts.select("doc_id", "text", *[
        F.when(F.col("text").rlike(kind.hint), F.regexp_extract_all("text", F.lit(kind.pattern), 0))
        .otherwise(F.expr("cast(array() as array<string>)")).alias(f"match_{kind.name}") for kind in kinds])
    cut = matched.select("doc_id", *[f"match_{kind.name}" for kind in kinds], *[
        F.when(F.size(f"match_{kind.name}") > 0, F.split("text", kind.pattern, -1)).alias(f"gap_{kind.name}")
        for kind in kinds])
    return cut.select("doc_id", F.array_sort(F.concat(*[
        spans_of(kind, rank, F.col(f"match_{kind.name}"), F.col(f"gap_{kind.name}"))
        for rank, kind in enumerate(kinds)])).alias("found"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
