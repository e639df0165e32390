"""Inputs at the edges: feeds in part files, cities without a name, broken messages, deep pages, dead attempts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gapmap.functions.values import parse_price
from gapmap.operators.links import page_links
from gapmap.plans import pulse
from gapmap.session import spread
from gapmap.sources.messages import MESSAGE_SCHEMA, decode_message
from gapmap.sources.readers import read_reviews_json
from gapmap.streaming.pulse import current_rows, run_to_table
from support import assert_same_rows


@pytest.fixture(scope="module")
def feed_folder(spark, sf0001):
    """The feed table as a folder of part files, beside the other tables."""
    root = tempfile.mkdtemp(prefix="parts-")
    for name in ("listings", "stay_reviews"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{root}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/review_feed.parquet").repartition(4).write.parquet(f"{root}/review_feed.parquet")
    return root


@pytest.mark.parametrize("job", [pulse.feed_stream_ingest, pulse.sentiment_pulse_stream])
def test_feed_in_part_files_equals_one_file(spark, sf0001, feed_folder, job):
    assert_same_rows(job(spark, feed_folder), job(spark, sf0001).collect())


def test_attempts_that_died_are_not_counted(spark):
    work = tempfile.mkdtemp(prefix="replay-")
    spark.range(5).write.parquet(f"{work}/in")
    # What an attempt leaves that moved its files but died before it was recorded.
    spark.range(5).write.parquet(f"{work}/table/rows/batch=0/attempt=dead")
    run_to_table(spark.readStream.schema("id long").parquet(f"{work}/in"), f"{work}/table", f"{work}/cp", mode="append", key="id")
    assert sorted(r.id for r in current_rows(spark, f"{work}/table", "append", "id").collect()) == list(range(5))


def test_prices_are_plain_decimals(spark):
    prices = {"$1,250.00": 1250.0, "$ 95.5": 95.5, "NaN": None, "Infinity": None, "12d": None, "$5f": None, "": None, "€9": None, None: None}
    rows = spark.createDataFrame([(p,) for p in prices], "p string").select("p", parse_price(F.col("p")).alias("v")).collect()
    assert {r.p: r.v for r in rows} == prices


def test_only_one_whole_object_is_a_message(spark):
    # Messages made up for this test, most of them broken on purpose.
    good = '{"business_id": "x", "stars": 4, "more": [1]}'
    texts = [good, f" {good} ", good + " junk", "{'business_id': 'x'}", good + "," + good, good[:-1], "5", "[]", "null", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.m for r in rows.select("i", decode_message(F.col("t").cast("binary")).alias("m")).collect()}
    assert [got[i] and (got[i].business_id, got[i].stars) for i in range(2)] == [("x", 4.0)] * 2
    assert all(got[i] is None or not any(got[i][f] for f in MESSAGE_SCHEMA.names) for i in range(2, len(texts)))


def test_review_fields_of_the_wrong_type_are_null(spark):
    folder = tempfile.mkdtemp(prefix="reviews-")
    with open(f"{folder}/a.json", "w") as out:  # made-up reviews
        out.write('{"review_id": "a", "stars": "NaN", "useful": 2}\n{"review_id": "b", "stars": 3} and more\n')
    rows = [(r.review_id, r.stars, r.useful) for r in read_reviews_json(spark, folder).collect()]
    assert sorted(rows, key=str) == [("a", None, 2.0), (None, None, None)]


def test_link_pages_may_nest_deeply():
    page = "<p>" * 3000 + '<h3> Alpha, <b>ON</b>, Canada </h3><table><a href="x.csv">x</a></table>'
    assert page_links(page) == [(0, "Alpha, ON, Canada", 0, "x.csv")]


def test_spreading_a_scan_starts_no_job(spark, sf0001):
    reviews = spark.read.parquet(f"{sf0001}/review.parquet").select("text")
    spark.sparkContext.setJobGroup("spread", "none expected")
    try:
        wide = spread(reviews, 7)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("spread")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert wide.rdd.getNumPartitions() == 7
