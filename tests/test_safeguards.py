"""Rules with stated values: strict records, own-input checks, and scoring of every row. All lines are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from listing_analytics.operators import cleaning, counting
from listing_analytics.plans.models import train_and_score
from listing_analytics.schemas import LISTING_SCHEMA
from listing_analytics.sources import files


def test_a_title_keeps_its_own_quotes(spark):
    lines = [json.dumps({"title": '"NaN"'}), '{"title": NaN}', '{"title": null}', "{}", '{"title": "  a "}', '{"title": 12}']
    feed = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    found = {r.line_id: r.title for r in counting.strict_titles(feed).collect()}
    assert found == {0: '"NaN"', 1: "NaN", 2: "None", 3: "UNKNOWN", 4: "a ", 5: "12"}


def test_own_input_is_refused_however_it_is_named(spark, tmp_path):
    source = tmp_path / "a b" / "in"
    spark.range(5).write.json(str(source))
    rows = spark.read.json(str(source))
    relative = os.path.relpath(source, os.getcwd())
    for target in (str(source), str(source.parent), f"file:{source}", f"file://{source}/", relative):
        with pytest.raises(ValueError):
            files.write_json_overwrite(rows, target)
        with pytest.raises(ValueError):
            files.replace_table(rows, target)
    assert spark.read.json(str(source)).count() == 5
    files.write_json_overwrite(rows, str(tmp_path / "a b" / "input-2"))


def test_every_listing_is_scored_or_kept_without_scores(spark, tmp_path):
    def listing(i):
        kind = i % 2
        return {"parent_asin": f"B{i}", "main_category": "ab"[kind], "title": f"t{i}", "average_rating": 1.0 + 3 * kind, "rating_number": 50, "price": float("nan") if i >= 60 else 10.0 + 500 * kind + i % 5, "description": ["x"] * (1 + kind)}

    raw = spark.createDataFrame([tuple(listing(i).get(n) for n in LISTING_SCHEMA.names) for i in range(64)], LISTING_SCHEMA)
    cleaned = cleaning.clean_listings(raw)
    scored = train_and_score(cleaned, str(tmp_path / "rows")).collect()
    assert len(scored) == 64
    without = [r for r in scored if r.prediction is None]
    assert {r.parent_asin for r in without} == {f"B{i}" for i in range(60, 64)} and all(r.cluster is None for r in without)
    rest = [r for r in scored if r.prediction is not None]
    assert all(r.predicted_index == r.category_index for r in rest)
    assert not {r.cluster for r in rest if r.category_index} & {r.cluster for r in rest if not r.category_index}


def test_kept_rows_are_released_after_the_block(spark):
    from listing_analytics.sources.files import persisted

    rows = spark.range(5)
    with persisted(rows) as kept:
        assert kept.count() == 5 and kept.storageLevel.useMemory
    assert not rows.storageLevel.useMemory
