"""Jobs on folders of files give what the same jobs give on tables; outputs survive a failed replacement."""

import os

import pytest
from helpers import bag
from pyspark.sql import functions as F

from listing_analytics.plans import counts, feeds
from listing_analytics.sources import files
from listing_analytics.sources.tables import read_table
from listing_analytics.streaming import folders


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def in_two_waves(spark, tables, scratch, table, number, line, job):
    """The job's result after half of the lines have landed, then all; the last run finds nothing new."""
    lines = read_table(spark, tables, table)
    for wave in (0, 1):
        lines.filter(F.col(number) % 2 == wave).select(line).write.text(f"{scratch}/landed/{wave}", lineSep="\n")
        job(spark, f"{scratch}/landed")
    return job(spark, f"{scratch}/landed").collect()


def test_word_counts(spark, tables, scratch):
    job = lambda spark, folder: folders.count_words_in_files(spark, folder, f"{scratch}/state")
    assert bag(in_two_waves(spark, tables, scratch, "text_lines", "line_id", "value", job)) == bag(counts.word_frequency(spark, tables).collect())


def test_title_counts(spark, tables, scratch):
    job = lambda spark, folder: folders.count_titles_in_files(spark, folder, f"{scratch}/state")
    assert bag(in_two_waves(spark, tables, scratch, "listing_feed", "line_id", "line", job)) == bag(feeds.title_frequency(spark, tables).collect())


def test_cleaned_listings(spark, tables, scratch):
    job = lambda spark, folder: folders.clean_listing_files(spark, folder, f"{scratch}/out", f"{scratch}/state")
    got = in_two_waves(spark, tables, scratch, "listing_feed", "line_id", "line", job)
    assert bag(got) == bag(feeds.clean_listing_feed(spark, tables).collect())


def test_merged_counts(spark, tables, scratch):
    job = lambda spark, folder: folders.merge_count_files(spark, folder, f"{scratch}/state")
    assert bag(in_two_waves(spark, tables, scratch, "count_lines", "line_id", "line", job)) == bag(counts.merge_count_lines(spark, tables).collect())
    lost = spark.read.parquet(f"{scratch}/state/set_aside")
    assert lost.filter(~F.contains("file_path", F.lit(f"{scratch}/landed"))).count() == 0
    valid = F.col("problem").isNull()
    assert lost.count() == counts.counting.parse_count_lines(counts.count_lines(spark, tables)).filter(~valid).count()


@pytest.mark.parametrize("write", [files.replace_table, files.write_json_overwrite])
def test_a_failed_replacement_leaves_the_old_output(spark, scratch, write, monkeypatch):
    monkeypatch.setattr("listing_analytics.sources.workspace.shared_dir", lambda spark: f"{scratch}/shared")
    read = lambda: {r.id for r in (spark.read.parquet if write is files.replace_table else spark.read.json)(f"{scratch}/out").collect()}
    write(spark.range(3), f"{scratch}/out")
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("broken")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        write(broken, f"{scratch}/out")
    assert read() == {0, 1, 2}
    before = os.listdir(f"{scratch}/shared")
    write(spark.range(5, 7), f"{scratch}/out")
    assert read() == {5, 6} and os.listdir(f"{scratch}/shared") == before
