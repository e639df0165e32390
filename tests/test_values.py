"""Edge cases of the column functions and small operators, on rows the tests make."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gapmap.functions import labels, values
from gapmap.functions.text import clean_text
from gapmap.operators import regions, routing, sentiment, zones


def one(spark, value, schema, expr):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


@pytest.mark.parametrize("price,want", [
    ("$1,250.00", 1250.0), ("1,250", 1250.0), ("$ 95.00", 95.0), ("$0.00", 0.0),
    ("N/A", None), ("", None), ("€120.00", None), (None, None),
])
def test_parse_price(spark, price, want):
    assert one(spark, price, "p string", values.parse_price(F.col("p"))) == want


def test_revenue_proxy(spark):
    df = spark.createDataFrame([(100.0, None), (None, 2.0), (10.0, 1.5)], "p double, r double")
    got = [r.x for r in df.select(values.revenue_proxy(F.col("p"), F.col("r")).alias("x")).collect()]
    assert got == [0.0, None, 15.0]


@pytest.mark.parametrize("dates,want", [("a, b", 2), ("", 1), ("a,b,", 3), ("a,b", 2), (None, None)])
def test_checkin_count(spark, dates, want):
    assert one(spark, dates, "d string", values.checkin_count(F.col("d"))) == want


def test_business_without_checkin_gets_zero(spark):
    business = spark.createDataFrame([("b1",), ("b2",), ("b3",)], "business_id string")
    checkin = spark.createDataFrame([("b1", "x, y"), ("b1", "z"), ("b3", None)], "business_id string, date string")
    got = sorted((r.business_id, r.checkin_count) for r in zones.business_checkins(business, checkin).collect())
    assert got == [("b1", 1), ("b1", 2), ("b2", 0), ("b3", 0)]


@pytest.mark.parametrize("score,want", [
    (100.0, labels.BALANCED), (100.001, labels.HIDDEN_GEM), (-100.0, labels.BALANCED),
    (-100.001, labels.SATURATED), (None, labels.BALANCED),
])
def test_market_status(spark, score, want):
    assert one(spark, score, "s double", labels.market_status(F.col("s"))) == want


@pytest.mark.parametrize("stay,venue,want", [
    (0.6, 0.6, labels.BOOMING), (0.49, 0.6, labels.POOR_STAY), (0.6, 0.49, labels.BAD_FOOD),
    (0.5, 0.6, labels.MIXED), (None, 0.9, labels.MIXED),
])
def test_tourism_status(spark, stay, venue, want):
    df = spark.createDataFrame([(stay, venue)], "s double, v double")
    assert df.select(labels.tourism_status(F.col("s"), F.col("v")).alias("x")).first().x == want


@pytest.mark.parametrize("status,want", [
    (labels.BOOMING, "success"), (labels.POOR_STAY, "warning"), (labels.BAD_FOOD, "info"), (labels.MIXED, "info"),
])
def test_status_severity(spark, status, want):
    assert one(spark, status, "s string", labels.status_severity(F.col("s"))) == want


@pytest.mark.parametrize("text,want", [
    ("<b>Nice</b> see http://x.y/z now", "Nice see now"),
    ("a < b > c", "a c"),
    ("nice place", "nice place"),
    ("line\r\nbreak\tand　wide", "line break and wide"),
    ("visit www.example.test today", "visit today"),
    (None, None),
])
def test_clean_text(spark, text, want):
    assert one(spark, text, "t string", clean_text(F.col("t"))) == want


@pytest.mark.parametrize("text,want", [
    ("2020-03-15 10:00:00", dt.datetime(2020, 3, 15, 10, 0)),
    ("2020-02-30 12:00:00", None), ("2019/05/06 10:00", None), ("n/a", None), ("", None), (None, None),
    ("2020-3-15 10:00:00", None), (" 2020-03-15 10:00:00", None),
])
def test_parse_event_time(spark, text, want):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert one(spark, text, "d string", values.parse_event_time(F.col("d"))) == want


def test_year_prefix_and_month(spark):
    df = spark.createDataFrame([("2019-03-05 10:00:00",), ("n/a",), ("",), (None,)], "d string")
    got = df.select(values.year_prefix(F.col("d")).alias("y"),
                    values.year_month(values.parse_event_time(F.col("d"))).alias("m")).collect()
    assert [(r.y, r.m) for r in got] == [("2019", "2019-03"), ("n/a", None), ("", None), (None, None)]


def test_region_and_unknown_city(spark):
    df = spark.createDataFrame(
        [("1", "A", "DC"), ("2", None, "TN"), ("3", "B", None), ("4", "C", "tn"), ("5", "D", "ON")],
        "business_id string, city string, state string",
    )
    us = regions.filter_region(df, regions.US_STATES).select("business_id", regions.city_name(F.col("city")).alias("c"))
    assert [(r.business_id, r.c) for r in us.collect()] == [("2", "Unknown")]
    assert [r.business_id for r in regions.filter_region(df, regions.CANADA_CODES).collect()] == ["5"]


def test_large_cities_threshold(spark):
    rows = [(f"a{i}", "Ninety", "TN") for i in range(99)] + [(f"b{i}", "Hundred", "TN") for i in range(100)]
    rows += [("b0", "Hundred", "TN")]
    df = spark.createDataFrame(rows, "business_id string, city string, state string")
    kept = routing.large_cities(routing.city_index(df, regions.US_STATES), 100).collect()
    assert [(r.city, r.businesses) for r in kept] == [("Hundred", 100)]


def test_routing_drops_unknown_and_copies_users(spark):
    business = spark.createDataFrame(
        [("b1", "X", "TN"), ("b2", "Y", "TN"), ("b3", "X", "PA")], "business_id string, city string, state string"
    )
    index = routing.kept_index(business, regions.US_STATES, 1)
    reviews = spark.createDataFrame(
        [("r1", "u1", "b1"), ("r2", "u1", "b2"), ("r3", "u1", "b3"), ("r4", "u2", "nope")],
        "review_id string, user_id string, business_id string",
    )
    routed = routing.route_by_city(reviews, index)
    assert sorted(r.review_id for r in routed.collect()) == ["r1", "r2", "r3"]
    users = spark.createDataFrame([("u1",), ("u3",)], "user_id string")
    copies = routing.route_users(users, routing.city_users(routed)).collect()
    assert sorted((r.user_id, r.city) for r in copies) == [("u1", "X"), ("u1", "Y")]


def test_id_in_two_cities_goes_to_least_name(spark):
    business = spark.createDataFrame([("b1", "Zed", "TN"), ("b1", "Alpha", "TN")],
                                     "business_id string, city string, state string")
    assert [r.city for r in routing.kept_index(business, regions.US_STATES, 1).collect()] == ["Alpha"]


def test_zone_without_listings_is_absent_and_null_prices_give_zero(spark):
    demand = spark.createDataFrame([(1, 3, 4.0, 10, 2), (2, 1, 3.0, 5, 0)],
                                   "zone_id int, total_businesses long, avg_biz_stars double, "
                                   "total_biz_reviews long, total_checkins long")
    supply = spark.createDataFrame([(1, 2, None, None)], "zone_id int, airbnb_listing_count long, "
                                                         "avg_nightly_price double, avg_actual_revenue double")
    centres = zones.centres_frame(spark, [(1, 36.0, -86.0), (2, 36.1, -86.1)])
    rows = zones.zone_features(demand, supply, centres).collect()
    assert len(rows) == 1 and rows[0].zone_id == 1
    assert rows[0].avg_nightly_price == 0.0 and rows[0].avg_actual_revenue == 0.0


def test_month_without_baseline_keeps_row(spark):
    venue = spark.createDataFrame([("2020-01", 0.9, 3)], "year_month string, yelp_avg_sentiment double, "
                                                         "yelp_review_count long")
    row = sentiment.compare_months(venue, sentiment.empty_baseline(spark)).first()
    assert row.sentiment_gap is None and row.tourism_status == labels.MIXED


def test_one_review_lies_in_thirty_windows(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 3, 15, 10, 0), 0.5)], "ts timestamp, sentiment double")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = sorted(sentiment.sliding_by_day(df, "ts", 30).collect(), key=lambda r: r.window_start)
    assert len(rows) == 30
    assert rows[0].window_start == dt.datetime(2020, 2, 15) and rows[-1].window_start == dt.datetime(2020, 3, 15)


def test_sample_fraction_one_keeps_everything_and_is_repeatable(spark, sf001):
    df = spark.read.parquet(f"{sf001}/stay_reviews.parquet")
    assert sentiment.sample_rows(df, 1.0).count() == df.count()
    a = sorted(r.id for r in sentiment.sample_rows(df, 0.1, 42).collect())
    b = sorted(r.id for r in sentiment.sample_rows(df, 0.1, 42).collect())
    n = df.count()
    assert a == b and abs(len(a) - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1


def test_missing_comments_column_becomes_empty(spark):
    df = spark.createDataFrame([(1, 2)], "listing_id long, id long")
    assert sentiment.ensure_column(df).first().comments == ""


@pytest.mark.parametrize("city,slash,fwd,words", [
    ("Fort Vale/Upper", "Fort Vale_Upper", "Fort Vale_Upper", "Fort_Vale/Upper"),
    ("A\\B, C", "A_B, C", "A\\B, C", "A\\B_C"),
])
def test_safe_names(spark, city, slash, fwd, words):
    df = spark.createDataFrame([(city,)], "c string")
    r = df.select(values.name_slash(F.col("c")).alias("a"), values.name_fwd(F.col("c")).alias("b"),
                  values.name_words(F.col("c")).alias("w")).first()
    assert (r.a, r.b, r.w) == (slash, fwd, words)


def test_key_hash_sample_ignores_partitioning(spark, sf001):
    df = spark.read.parquet(f"{sf001}/stay_reviews.parquet")
    a = sorted(r.id for r in sentiment.sample_rows(df.repartition(3), 0.1, 42, key="id").collect())
    b = sorted(r.id for r in sentiment.sample_rows(df.repartition(7), 0.1, 42, key="id").collect())
    n = df.count()
    assert a == b and abs(len(a) - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1


def test_fill_zero_skips_strings(spark):
    df = spark.createDataFrame([(None, None, None)], "a long, b double, s string")
    row = zones.fill_zero(df).first()
    assert (row.a, row.b, row.s) == (0, 0.0, None)


def test_read_entity_reads_every_matching_file(spark):
    import json
    import os
    import tempfile

    root = tempfile.mkdtemp(prefix="entity-")
    for rel, ids in {"x/review.json": [1, 2], "y/z/yelp_review.json": [3], "y/tip.json": [9]}.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as f:
            f.write("".join(json.dumps({"i": i}) + "\n" for i in ids))
    from gapmap.sources.readers import read_entity

    assert sorted(r.i for r in read_entity(spark, root, "review", "i long").collect()) == [1, 2, 3]
