"""Text column expressions: white space, word tokens, n-grams, word counts.

All of them are built-in Spark SQL functions with Java regular expressions,
so they run inside whole-stage code generation with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: tab, line feed, vertical tab,
# form feed, carriage return, the information separators 0x1C-0x1F, next
# line 0x85, the line and paragraph separators U+2028/U+2029 and every space
# separator (category Zs, no-break space included). Zero-width space is not
# white space. Valid in Java regex and in RE2.
WS_CLASS = r"\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F}\x{85}\x{2028}\x{2029}\p{Zs}"
WS = f"[{WS_CLASS}]"
NON_WS_RUN = f"[^{WS_CLASS}]+"
BLANK = rf"\A{WS}*\z"

# A TF-IDF word: a maximal run of letters, numbers or underscore, two or more
# characters long. Combining marks are not word characters.
TOKEN = r"[\p{L}\p{N}_]{2,}"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: str | Column) -> Column:
    """True when the text has only white space (or no characters)."""
    return col_of(text).rlike(BLANK)


def word_count(text: str | Column) -> Column:
    """Number of non-empty pieces of the text split on white space."""
    return F.coalesce(F.regexp_count(col_of(text), F.lit(NON_WS_RUN)), F.lit(0)).cast("int")


def tokens(text: str | Column) -> Column:
    """Lowercased word tokens, in text order, repeats kept."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(TOKEN), 0)


def ngrams_of(toks: str | Column, n: int) -> Column:
    """Every run of ``n`` consecutive tokens joined by one space.

    Built from ``n`` shifted slices of the token array zipped together, so no
    lambda reads the token array: if the optimizer inlines the tokenizing
    expression, it is still evaluated a fixed number of times per row, not
    once per n-gram.
    """
    t = col_of(toks)
    if n == 1:
        return t
    count = F.greatest(F.size(t) - (n - 1), F.lit(0))
    shifted = [F.slice(t, j + 1, count).alias(f"w{j}") for j in range(n)]
    grams = F.transform(F.arrays_zip(*shifted),
                        lambda r: F.concat_ws(" ", *[r[f"w{j}"] for j in range(n)]))
    return F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>"))


def terms(toks: str | Column, lo: int, hi: int) -> Column:
    """All n-grams for n in [lo, hi], built after short words were dropped."""
    if lo < 1 or hi < lo:
        raise ValueError(f"bad n-gram range ({lo}, {hi})")
    parts = [ngrams_of(toks, n) for n in range(lo, hi + 1)]
    return parts[0] if len(parts) == 1 else F.concat(*parts)
