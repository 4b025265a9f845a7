"""Token lists stored in their printed form, e.g. ``['batteri', "it's"]``.

Stage files of earlier hours hold token arrays as printed list literals: each
element in single quotes (double quotes when it holds a single quote and no
double quote) with backslash escapes.  :func:`parse_token_list` turns such a
string back into an array with built-in expressions: the elements are found
with a regular expression, their escapes rewritten into JSON escapes, and the
result read with ``from_json``.  :func:`print_token_list` writes the same form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted element: single- or double-quoted, with backslash escapes.
_ELEMENT = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
# A backslash that is not itself escaped.
_FREE_BACKSLASH = r"(?<!\\)((?:\\\\)*)\\"


def parse_token_list(col: Column) -> Column:
    """Array of the decoded elements; '[]' gives an empty array."""
    elements = F.regexp_extract_all(col, F.lit(_ELEMENT), 0)

    def to_json(e: Column) -> Column:
        body = F.substring(e, 2, F.length(e) - 2)
        single = F.substring(e, 1, 1) == "'"
        # Inside single quotes a double quote is literal and must be escaped for JSON.
        body = F.when(single, F.replace(body, F.lit('"'), F.lit('\\"'))).otherwise(body)
        body = F.regexp_replace(body, _FREE_BACKSLASH + "'", "$1'")
        body = F.regexp_replace(body, _FREE_BACKSLASH + r"x([0-9a-fA-F]{2})", "$1\\\\u00$2")
        return F.concat(F.lit('"'), body, F.lit('"'))

    as_json = F.concat(F.lit("["), F.array_join(F.transform(elements, to_json), ","), F.lit("]"))
    return F.when(col.isNull(), F.lit(None)).otherwise(F.from_json(as_json, "array<string>"))


def _escape_char(c: Column) -> Column:
    cp = F.ascii(c)
    hexd = F.lower(F.hex(cp))
    return (
        F.when(c == "\\", F.lit("\\\\"))
        .when(c == "\n", F.lit("\\n")).when(c == "\r", F.lit("\\r")).when(c == "\t", F.lit("\\t"))
        .when(c.rlike(r"^[\p{C}\p{Z}]$") & (c != " "),
              F.when(cp < 256, F.concat(F.lit("\\x"), F.lpad(hexd, 2, "0")))
              .when(cp < 65536, F.concat(F.lit("\\u"), F.lpad(hexd, 4, "0")))
              .otherwise(F.concat(F.lit("\\U"), F.lpad(hexd, 8, "0"))))
        .otherwise(c)
    )


def print_token_list(col: Column) -> Column:
    """The printed list form of a token array (inverse of :func:`parse_token_list`)."""
    def element(t: Column) -> Column:
        use_double = F.contains(t, F.lit("'")) & ~F.contains(t, F.lit('"'))
        chars = F.transform(F.split(t, "(?!$)", -1), _escape_char)
        body = F.array_join(F.filter(chars, lambda c: c != ""), "")
        body_single = F.replace(body, F.lit("'"), F.lit("\\'"))
        return F.when(use_double, F.concat(F.lit('"'), body, F.lit('"'))).otherwise(
            F.concat(F.lit("'"), body_single, F.lit("'")))

    return F.concat(F.lit("["), F.array_join(F.transform(col, element), ", "), F.lit("]"))
