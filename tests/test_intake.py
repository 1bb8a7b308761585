"""The intake job: files taken once, also after a failed run, and the catalogue equal to a single merge."""

import pytest
from pyspark.sql import functions as F

from listing_analytics.plans.feeds import upsert_feed_into_catalog
from listing_analytics.schemas import LISTING_FIELDS
from listing_analytics.sources.tables import read_table
from listing_analytics.streaming import intake


def as_text(df):
    return sorted(r.t for r in df.select(F.to_json(F.struct(*LISTING_FIELDS, "source")).alias("t")).collect())


@pytest.fixture(scope="module")
def tables(medium):
    return medium


def land(feed, landing, wave, waves):
    files = [r.feed_file for r in feed.groupBy("feed_file").agg(F.max("received_at").alias("t")).orderBy("t", "feed_file").collect()]
    part = files[wave * len(files) // waves : (wave + 1) * len(files) // waves]
    feed.filter(F.col("feed_file").isin(part)).repartition(3, "feed_file").write.parquet(f"{landing}/{wave}")


def test_runs_and_failures_do_not_change_the_result(spark, tables, tmp_path, monkeypatch):
    feed, listings = read_table(spark, tables, "listing_feed"), read_table(spark, tables, "listings")
    landing, state, once = (str(tmp_path / n) for n in ("landing", "state", "once"))
    land(feed, landing, 0, 2)
    intake.load_new_files(spark, landing, listings, state)
    first = as_text(intake.current_catalog(spark, state))
    land(feed, landing, 1, 2)

    def broken(*args):
        raise OSError("made-up failure of the disk")

    with monkeypatch.context() as patch:
        patch.setattr(intake, "merged_catalog", broken)
        with pytest.raises(Exception):
            intake.load_new_files(spark, landing, listings, state)
    assert as_text(intake.current_catalog(spark, state)) == first
    for _ in range(2):
        intake.load_new_files(spark, landing, listings, state)
    intake.load_new_files(spark, landing, listings, once)
    taken = sorted(map(tuple, intake.taken_files(spark, state).collect()))
    assert taken == sorted(map(tuple, intake.taken_files(spark, once).collect()))
    assert len(taken) == feed.select("feed_file").distinct().count()
    assert sum(t[2] for t in taken) == feed.count()
    known = {r.parent_asin for r in listings.select("parent_asin").collect()} - {None}
    merged = upsert_feed_into_catalog(spark, tables)
    assert sum(t[5] for t in taken) == merged.filter("source = 'feed'").filter(~F.col("parent_asin").isin(list(known))).count()
    # Of several catalogue rows for one id any may stand, so only the feed's records are compared.
    from_feed = F.col("source") == "feed"
    assert as_text(intake.current_catalog(spark, state).filter(from_feed)) == as_text(merged.filter(from_feed))
    assert intake.current_catalog(spark, state).count() == merged.count()


def test_only_listings_with_new_records_are_merged(spark, tables, monkeypatch):
    before = intake.catalog_rows(read_table(spark, tables, "listings")).dropDuplicates(["parent_asin"]).limit(20).cache()
    some = [r.parent_asin for r in before.select("parent_asin").orderBy("parent_asin").limit(3).collect()]
    first = F.struct(F.lit("2026-01-01").cast("timestamp").alias("landed_at"), F.lit("f").alias("feed_file"))
    records = before.filter(F.col("parent_asin").isin(some)).withColumns({"title": F.lit("newer"), "_delivered": first.landed_at, "_line": F.lit(1).cast("bigint"), "_first": first})
    records = records.union(records.limit(1).withColumn("parent_asin", F.lit("brand new")))
    text = lambda df: sorted(r.t for r in df.select(F.to_json(F.struct(*before.columns)).alias("t")).collect())
    expected, merge, merged = text(intake.merged_catalog(before, records)), intake.merged_catalog, []
    monkeypatch.setattr(intake, "merged_catalog", lambda old, new: merged.append(old) or merge(old, new))
    assert text(intake.updated_catalog(before, records)) == expected
    assert sorted(r.parent_asin for r in merged[0].collect()) == some
