"""JSON record tests and field extraction on raw feed lines.

Two readings of a line exist:

* the *strict* reading used by the title counter: after stripping outer
  whitespace the line must be exactly one JSON object with double-quoted
  strings and nothing after it (NaN and Infinity are accepted as numbers);
* the *lenient* typed reading used by the cleaning job, which behaves like
  Spark's JSON Lines reader in PERMISSIVE mode.

Both are single ``from_json`` calls, so they stay inside generated code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_analytics.functions.text import lstrip_ws, strip_ws

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Characters the JSON reader itself treats as blank around a record.
JSON_BLANK_CHARS = " \t\r\n"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is evaluated a single time, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _wrapped_objects(stripped: Column, end: Column) -> Column:
    # The text becomes the first of two elements; the second holds a mark that
    # the text cannot know. Text after the object, such as a closing bracket or
    # a second object, leaves the mark missing or out of its place.
    return F.from_json(
        F.concat(F.lit("["), stripped, F.lit(',{"end":"'), end, F.lit('"}]')),
        T.ArrayType(T.MapType(T.StringType(), T.StringType())),
        STRICT_JSON_OPTIONS,
    )


def strict_object(line: Column) -> Column:
    """The line's top-level object as ``map<string,string>`` when the stripped
    line is exactly one strict JSON object, else null.

    Nested values are kept as compact JSON text; duplicate keys are all kept,
    in order, so callers can take the last occurrence.
    """
    s = strip_ws(line)
    end = F.md5(s)

    def first_object(parsed: Column) -> Column:
        closed = F.try_element_at(F.try_element_at(parsed, F.lit(2)), F.lit("end")) == end
        return F.when((F.size(parsed) == 2) & closed, F.element_at(parsed, 1))

    return F.when(s.startswith("{") & s.endswith("}"), once(_wrapped_objects(s, end), first_object))


def is_strict_object(line: Column) -> Column:
    """True when the stripped line is exactly one strict JSON object (never null)."""
    return F.coalesce(strict_object(line).isNotNull(), F.lit(False))


def last_value(obj: Column, key: str) -> Column:
    """Value of the last occurrence of ``key`` in a map parsed by :func:`strict_object`."""
    values = F.map_values(F.map_filter(obj, lambda k, v: k == F.lit(key)))
    return F.try_element_at(values, F.lit(-1))


def record_title(obj: Column, line: Column, missing: str = "UNKNOWN", null_text: str = "None") -> Column:
    """Title key of a strict record and its line: the string with leading whitespace removed,
    ``missing`` when the key is absent, ``null_text`` when it is JSON null, and
    compact JSON text for numbers, booleans, arrays and objects."""
    value = last_value(obj, "title")
    # The JSON generator writes non-finite numbers as quoted strings; the line tells them from titles with quotes.
    number = value.isin('"NaN"', '"Infinity"', '"-Infinity"') & line.rlike(r'"title"\s*:\s*[-+]?(NaN|INF|Infinity)')
    value = F.when(number, F.regexp_replace(value, '"', "")).otherwise(value)
    return (
        F.when(obj.isNull(), F.lit(None))
        .when(~F.map_contains_key(obj, "title"), F.lit(missing))
        .when(value.isNull(), F.lit(null_text))
        .otherwise(lstrip_ws(value))
    )


def is_blank_record(line: Column) -> Column:
    """Lines the JSON Lines reader skips: empty or only JSON blank characters."""
    return F.btrim(line, F.lit(JSON_BLANK_CHARS)) == F.lit("")


def typed_records(line: Column, schema: T.StructType) -> Column:
    """Lenient typed parse of one JSON Lines record as an array of rows.

    An object gives one element, an array of objects one element per object and
    an empty array none; anything else unparsable gives null. A field whose
    value does not fit its type becomes null while its siblings survive.
    """
    return F.from_json(line, T.ArrayType(schema), {"mode": "PERMISSIVE"})
