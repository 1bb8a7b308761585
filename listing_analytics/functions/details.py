"""Typed values from free-form product details; text of any other form gives null."""

from __future__ import annotations

import calendar
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

POUND = 0.45359237
# Kilograms in each unit of weight.
UNITS = {"pounds": POUND, "ounces": POUND / 16, "kilograms": 1.0}


def _folded(text: Column) -> Column:
    """Lower case for A to Z alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def detail(details: Column, name: str) -> Column:
    """The value of the entry ``name``, whatever the case of its key, without outer spaces.

    Of several such keys the one spelled exactly so wins, else the smallest.
    """
    matching = F.filter(F.map_entries(details), lambda e: _folded(e.key) == name.lower())
    ranked = F.transform(matching, lambda e: F.struct((e.key != name).alias("other"), e.key.alias("key"), e.value.alias("value")))
    return F.btrim(F.array_min(ranked)["value"], F.lit(" "))


def weight_kg(text: Column) -> Column:
    """Kilograms of a weight such as ``1.5 pounds``."""
    part = lambda i: F.regexp_extract(text, rf"(?i)^([0-9]+(?:\.[0-9]+)?) +({'|'.join(UNITS)})\z", i)
    factor = F.lit(None).cast("double")
    for unit, kilograms in UNITS.items():
        factor = F.when(_folded(part(2)) == unit, F.lit(kilograms)).otherwise(factor)
    return part(1).try_cast("double") * factor


def english_date(text: Column) -> Column:
    """The date of a text such as ``June 27, 2021``."""
    months = list(calendar.month_name)[1:]
    part = lambda i: F.regexp_extract(text, rf"(?i)^({'|'.join(months)}) ([0-9]{{1,2}}), ([0-9]{{4}})\z", i)
    month = F.array_position(F.array(*[F.lit(m.lower()) for m in months]), _folded(part(1)))
    iso = F.concat_ws("-", part(3), F.lpad(month.cast("string"), 2, "0"), F.lpad(part(2), 2, "0"))
    return F.when(part(3) > "0000", iso.try_cast("date"))
