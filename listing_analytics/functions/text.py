"""Text rules shared by cleaning, tokenising and word counting.

Python's notion of whitespace (``str.split()``/``str.strip()``) covers 29 code
points. Java's ``\\s`` misses most of them, so the set is spelt out once here and
used both as a regex class body and as a literal for ``btrim``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace code points of Python's str.isspace(), as a Java regex class body:
# tab to CR, U+001C to U+0020, U+0085, U+00A0, U+1680, U+2000 to U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WS_CLASS = (
    r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The same 29 characters as a literal string, for btrim/ltrim.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java's \s: the six ASCII whitespace characters a single-character tokenizer splits on.
ASCII_WS_CLASS = r" \t\n\x0B\f\r"

UNKNOWN = "unknown"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.btrim(c, F.lit(" "))


def strip_ws(c: Column) -> Column:
    """Remove outer whitespace of the 29-character set."""
    return F.btrim(c, F.lit(WS_CHARS))


def lstrip_ws(c: Column) -> Column:
    """Remove leading whitespace of the 29-character set."""
    return F.ltrim(c, F.lit(WS_CHARS))


def norm_text(c: Column, default: str = UNKNOWN) -> Column:
    """Normalise text for matching: null or '' gives ``default``; otherwise
    lower-case, delete everything but a-z, 0-9 and whitespace, strip outer whitespace.

    Characters are deleted rather than replaced, so 'Café 2-Pack' gives
    'caf 2pack' and inner runs of whitespace are kept.
    """
    kept = F.regexp_replace(F.lower(c), f"[^a-z0-9{WS_CLASS}]", "")
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(strip_ws(kept))


def split_words(c: Column) -> Column:
    """Array of maximal runs of non-whitespace characters; never an empty word."""
    return F.filter(F.split(c, f"[{WS_CLASS}]+"), lambda w: w != F.lit(""))


def word_count(c: Column) -> Column:
    """Number of whitespace-separated words in a string (0 for null)."""
    return F.coalesce(F.size(split_words(c)), F.lit(0))


def tokenize_lower(c: Column) -> Column:
    """Lower-case and split at every single ASCII whitespace character.

    Empty tokens between adjacent separators and a leading empty token are
    kept, trailing empty tokens dropped, and '' gives [''] — the behaviour of a
    Java ``String.split`` on ``\\s``.
    """
    low = F.lower(c)
    body = F.regexp_replace(low, f"[{ASCII_WS_CLASS}]+$", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when((low != F.lit("")) & (body == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(body, f"[{ASCII_WS_CLASS}]", -1))
    )


def ngrams(tokens: Column, n: int = 2) -> Column:
    """Adjacent n-token windows joined by one space; fewer than n tokens gives []."""
    count = F.greatest(F.size(tokens) - F.lit(n - 1), F.lit(0))
    idx = F.sequence(F.lit(0), count - F.lit(1))
    windows = F.transform(
        idx, lambda i: F.concat_ws(" ", F.slice(tokens, i + F.lit(1), F.lit(n)))
    )
    return F.when(count == F.lit(0), F.array().cast("array<string>")).otherwise(windows)
