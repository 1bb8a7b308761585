"""Reports that tell which listings to mend and when to fit the models anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.operators.features import FEATURE_NAMES, drop_nan_features, feature_rows
from listing_analytics.operators import cleaning
from listing_analytics.plans.catalog import cleaned_listings
from listing_analytics.plans.enrich import listing_quality_flags
from listing_analytics.plans.feeds import latest_feed_records
from listing_analytics.plans.models import conversion_regression
from listing_analytics.sources.tables import read_table
from listing_analytics.sources.workspace import broadcast_if_small, stored

DEFECTS = ("no_images", "short_description", "few_ratings", "missing_title")


def outlying_prices(priced: DataFrame, group: str, price: str, reach: float = 1.5) -> DataFrame:
    """Rows whose price is below ``low`` or above ``high`` of their group.

    Prices are skewed, so the limits are ratios: the quartiles' ratio to the
    power of ``reach`` beyond the quartiles. Prices that are null, NaN or not above 0 take no part.
    """
    peers = priced.filter((F.col(price) > 0) & ~F.isnan(price))
    quartile = lambda p: F.expr(f"percentile_disc({p}) within group (order by `{price}`)")
    limits = peers.groupBy(F.col(group).alias("_group")).agg(quartile(0.25).alias("_q1"), quartile(0.75).alias("_q3"))
    ratio = F.pow(F.col("_q3") / F.col("_q1"), F.lit(reach))
    limits = limits.select("_group", (F.col("_q1") / ratio).alias("low"), (F.col("_q3") * ratio).alias("high"))
    judged = peers.join(broadcast_if_small(stored(limits, "price-limits")), F.col(group) == F.col("_group")).drop("_group")
    return judged.filter((F.col(price) < F.col("low")) | (F.col(price) > F.col("high")))


def price_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Listings priced far out of line with their category, as a sign of typing errors or fraud."""
    priced = cleaned_listings(spark, tables).select("parent_asin", "main_category", "price")
    return outlying_prices(priced, "main_category", "price")


def lost_orders_report(spark: SparkSession, tables: str) -> DataFrame:
    """Orders that each listing loses against what the conversion model expects, with its defects.

    ``lost_orders`` is negative where a listing sells better than expected.
    """
    expected = conversion_regression(spark, tables).groupBy("parent_asin").agg(F.avg("prediction").alias("_rate"))
    outcomes = read_table(spark, tables, "listing_outcomes").filter("conversion_rate is not null").dropDuplicates()
    observed = outcomes.groupBy("parent_asin").agg(
        F.sum("sessions").alias("sessions"), F.sum(F.col("sessions") * F.col("conversion_rate")).alias("observed_orders")
    )
    defects = listing_quality_flags(spark, tables).groupBy("parent_asin").agg(*[F.bool_or(d).alias(d) for d in DEFECTS])
    rows = expected.join(observed, "parent_asin").join(defects, "parent_asin")
    orders = F.col("sessions") * F.col("_rate")
    return rows.select(
        "parent_asin", "sessions", "observed_orders", orders.alias("expected_orders"), (orders - F.col("observed_orders")).alias("lost_orders"), *DEFECTS
    )


def drift(before: DataFrame, later: DataFrame, period: str, numbers: list[str], label: str) -> DataFrame:
    """How far each ``period`` of ``later`` lies from ``before``: ``records`` and a ``distance`` from 0 to 1 per feature.

    For numbers it is the largest gap between the shares of rows up to any
    value, for the label half the sum of the gaps between its values' shares.
    Rows are counted per value first, so windows run over distinct values only.
    """
    value = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("x"), F.lit(None).cast("string").alias("name")) for n in numbers],
                    F.struct(F.lit(label).alias("feature"), F.lit(None).cast("double").alias("x"), F.col(label).alias("name")))
    counted = lambda df, *keys: df.select(*keys, F.inline(value)).groupBy(*keys, "feature", "x", "name").agg(F.count("*").alias("_n"))
    now = stored(counted(later, period), "later-values")
    records = now.groupBy(period, "feature").agg(F.sum("_n").alias("records"))
    base = stored(counted(before), "earlier-values")
    totals = base.groupBy("feature").agg(F.sum("_n").alias("_total"))
    # Every period meets all values of the earlier rows.
    then = base.join(F.broadcast(records.select(period, "feature")), "feature")
    both = now.select(period, "feature", "x", "name", F.col("_n").alias("_now"), F.lit(0).alias("_then")).unionByName(
        then.select(period, "feature", "x", "name", F.lit(0).alias("_now"), F.col("_n").alias("_then"))
    )
    both = both.groupBy(period, "feature", "x", "name").agg(F.sum("_now").alias("_now"), F.sum("_then").alias("_then"))
    shares = both.join(F.broadcast(records), [period, "feature"]).join(F.broadcast(totals), "feature", "left")
    upto = Window.partitionBy(period, "feature").orderBy("x").rangeBetween(Window.unboundedPreceding, 0)
    gap = lambda now, then: F.abs(now / F.col("records") - then / F.col("_total"))
    of_numbers = shares.filter(F.col("feature") != label).withColumn("_gap", gap(F.sum("_now").over(upto), F.sum("_then").over(upto)))
    of_label = shares.filter(F.col("feature") == label).withColumn("_gap", gap(F.col("_now"), F.col("_then")) / 2)
    summed = lambda df, total: df.groupBy(period, "feature", "records").agg(total("_gap").alias("distance"))
    return summed(of_numbers, F.max).union(summed(of_label, F.sum))


def feed_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Month by month, how far the feed's listings have moved from the catalogue that the models were fitted on."""
    keep = ["main_category"]
    catalog = drop_nan_features(feature_rows(cleaned_listings(spark, tables), keep=keep))
    records = latest_feed_records(spark, tables)
    filled = cleaning.fill_array_defaults(cleaning.fill_numeric_defaults(cleaning.fill_text_defaults(records)))
    month = F.to_date(F.date_trunc("month", "received_at")).alias("month")
    feed = drop_nan_features(feature_rows(filled, keep=[month, *keep]))
    return drift(catalog, feed, "month", list(FEATURE_NAMES), "main_category")
