"""Versions of records over time, and the version that was valid at a given moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def comparable(df: DataFrame, columns: Sequence[str]) -> Column:
    """The columns as one value that can be compared; the order of map entries does not count."""
    is_map = lambda n: isinstance(df.schema[n].dataType, T.MapType)
    return F.struct(*[(F.array_sort(F.map_entries(n)) if is_map(n) else F.col(n)).alias(n) for n in columns])


def history(records: DataFrame, key: str, time: str, tie: str, columns: Sequence[str]) -> DataFrame:
    """Runs of equal records per ``key`` as versions with ``valid_from`` and ``valid_to``.

    Of records with equal time only the one with the largest ``tie`` counts.
    They are picked by a grouped aggregate first, so that a key that was
    delivered very often sends one record per moment to its window.
    """
    newest = records.groupBy(key, time).agg(F.max_by(F.struct(*columns), tie).alias("_r"))
    moments = newest.select(F.col(time).alias("valid_from"), "_r.*")
    order = Window.partitionBy(key).orderBy("valid_from")
    marked = moments.withColumn("_c", comparable(moments, columns)).withColumn("_before", F.lag("_c").over(order))
    versions = marked.filter(~F.col("_c").eqNullSafe(F.col("_before")))
    return versions.select(*columns, "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def as_of(events: DataFrame, versions: DataFrame, key: str, time: str, since: str, values: Sequence[str]) -> DataFrame:
    """Add to each event the ``values`` of its key's latest version at that time, null before the first one.

    Events meet versions of their own day in one window per key and day. The
    version that a day starts with comes from a second window over one row per key and
    day, so a key with very many events never lands in one task.
    """
    day = lambda c: F.to_date(c).alias("_day")
    version = F.struct(since, *[n for n in values if n != since])
    nothing = F.lit(None).cast(versions.select(version.alias("v")).schema["v"].dataType)
    changes = versions.select(key, day(since), F.col(since).alias("_at"), version.alias("_v"))
    closing = changes.groupBy(key, "_day").agg(F.max_by("_v", "_at").alias("_v"))
    days = closing.union(events.select(key, day(time), nothing).distinct())
    days = days.groupBy(key, "_day").agg(F.first("_v", ignorenulls=True).alias("_v"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col(key).alias("_k"), F.col("_day").alias("_d"), F.last("_v", ignorenulls=True).over(earlier).alias("_start"))

    event = F.struct(*events.columns)
    rows = events.select(key, day(time), F.col(time).alias("_at"), nothing.alias("_v"), event.alias("_e"))
    rows = rows.union(changes.select("*", F.lit(None).cast(rows.schema["_e"].dataType)))
    so_far = Window.partitionBy(key, "_day").orderBy("_at", F.col("_e").isNotNull())
    found = rows.withColumn("_v", F.last("_v", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.filter(F.col("_e").isNotNull())
    joined = found.join(days, found[key].eqNullSafe(days["_k"]) & (found["_day"] == days["_d"]), "left")
    latest = F.coalesce("_v", "_start")
    return joined.select("_e.*", *[latest[n].alias(n) for n in values])
