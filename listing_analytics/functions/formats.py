"""Text line formats of the counting jobs' outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def python_repr_quote(s: Column) -> Column:
    """Quote a string the way Python's ``repr`` does for printable text.

    Single quotes with backslash and single quote escaped, unless the text holds
    a single quote and no double quote: then double quotes with only
    backslashes escaped. Other characters are written unchanged.
    """
    bs = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    use_double = F.contains(s, F.lit("'")) & ~F.contains(s, F.lit('"'))
    return F.when(use_double, F.concat(F.lit('"'), bs, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(bs, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def pair_line(word: Column, count: Column) -> Column:
    """``('word', 3)``: a (word, count) tuple as Python prints it."""
    return F.concat(F.lit("("), python_repr_quote(word), F.lit(", "), count.cast("string"), F.lit(")"))


def total_line(total: Column) -> Column:
    """``Total number of words: N`` with a plain decimal N."""
    return F.concat(F.lit("Total number of words: "), total.cast("string"))


def escape_key(key: Column) -> Column:
    """Escape backslash, tab, CR and LF so a key never holds a raw tab or line break."""
    out = F.replace(key, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    out = F.replace(out, F.lit("\r"), F.lit("\\r"))
    return F.replace(out, F.lit("\n"), F.lit("\\n"))


_UNESCAPED = {"\\\\": "\\", "\\t": "\t", "\\r": "\r", "\\n": "\n"}


def unescape_key(key: Column) -> Column:
    """Inverse of :func:`escape_key`, reading escapes left to right."""
    pieces = F.regexp_extract_all(key, F.lit(r"(\\.|[^\\]|\\$)"), 1)
    out = F.transform(pieces, lambda p: _unescape_piece(p))
    return F.array_join(out, "")


def _unescape_piece(p: Column) -> Column:
    expr = F.when(F.lit(False), p)
    for escaped, raw in _UNESCAPED.items():
        expr = expr.when(p == F.lit(escaped), F.lit(raw))
    return expr.otherwise(p)


def key_count_line(key: Column, count: Column) -> Column:
    """``key<TAB>count`` with the key escaped and no quoting."""
    return F.concat(escape_key(key), F.lit("\t"), count.cast("string"))
