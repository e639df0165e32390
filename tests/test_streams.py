"""Streams: equal to the batch result, survive a restart, and treat late rows per output mode."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from gapmap.operators.sentiment import BASELINE_SCHEMA, sliding_by_day
from gapmap.plans import pulse as pulse_plan
from gapmap.plans.sentiment import scored_reviews, sliding_venue_sentiment, stay_monthly_baseline
from gapmap.functions.sentiment import add_sentiment
from gapmap.sources.messages import FEED_SCHEMA, decode_feed, read_feed_stream
from gapmap.streaming.pulse import current_rows, daily_sentiment, pulse, run_to_table, sliding_sentiment
from support import assert_same_rows


def _write_arrivals(spark, frames, folder):
    for i, frame in enumerate(frames, start=1):
        frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}/arrival={i:04d}")


def test_feed_stream_equals_batch_windows(spark, sf001):
    streamed = pulse_plan.sliding_feed_sentiment_stream(spark, sf001)
    decoded = decode_feed(spark.read.parquet(f"{sf001}/review_feed.parquet"))
    batch = sliding_by_day(add_sentiment(decoded, "text"), "event_time", 30)
    cols = ["window_start", "window_end", "review_count", "avg_sentiment"]
    assert_same_rows(streamed.select(cols), batch.select(cols).collect())


def test_day_totals_equal_window_grouping(spark, sf001):
    by_day = sliding_venue_sentiment(spark, sf001)
    scored = scored_reviews(spark, sf001).where(F.col("ts").isNotNull())
    direct = scored.groupBy(F.window("ts", "30 days", "1 day")).agg(
        F.count("*").alias("review_count"), F.avg("sentiment").alias("avg_sentiment")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "review_count", "avg_sentiment")
    assert_same_rows(by_day, direct.collect())
    total = by_day.agg(F.sum("review_count")).first()[0]
    assert total == 30 * scored.count()


def test_pulse_restart_equals_uninterrupted_run(spark, sf001):
    work = tempfile.mkdtemp(prefix="pulse-restart-")
    baseline = stay_monthly_baseline(spark, sf001)
    feed = spark.read.parquet(f"{sf001}/review_feed.parquet")
    median = feed.groupBy("partition").agg(F.percentile("offset", 0.5).alias("m"))
    marked = feed.join(median, "partition").withColumn("first", F.col("offset") < F.col("m"))
    first = marked.where("first").drop("first", "m")
    rest = marked.where("not first").drop("first", "m")
    source = lambda: read_feed_stream(spark, f"{work}/feed", options={"recursiveFileLookup": "true"})
    _write_arrivals(spark, [first], f"{work}/feed")
    pulse_plan.run_pulse(spark, source(), baseline, f"{work}/pulse")
    rest.coalesce(1).write.parquet(f"{work}/feed/arrival=0002")
    restarted = pulse_plan.run_pulse(spark, source(), baseline, f"{work}/pulse")
    whole = tempfile.mkdtemp(prefix="pulse-whole-")
    _write_arrivals(spark, [feed], f"{whole}/feed")
    once = pulse_plan.run_pulse(
        spark, read_feed_stream(spark, f"{whole}/feed", options={"recursiveFileLookup": "true"}), baseline,
        f"{whole}/pulse",
    )
    assert_same_rows(restarted, once.collect())


def _message(date, offset):
    # Made-up feed message for the test.
    value = json.dumps({"business_id": "b1", "user_id": "u1", "stars": 4.0, "text": "great food",
                        "date": date, "stream_timestamp": "2024-03-01T00:00:00.000000"})
    return (None, value.encode(), "reviews", 0, offset, None, 0)


@pytest.mark.parametrize("mode,jan_count,windows", [("complete", 2, 61), ("update", 1, 61), ("append", 1, 31)])
def test_late_rows_by_output_mode(spark, mode, jan_count, windows):
    """Four arrivals: Jan 1, Jun 1, Jun 2, then Jan 1 again (late by five months).

    Complete mode counts the late row; update and append drop it.  Append emits only windows
    closed by the watermark: the 30 January ones and the one ending on Jun 2 at midnight.
    """
    work = tempfile.mkdtemp(prefix=f"late-{mode}-")
    dates = ["2020-01-01 10:00:00", "2020-06-01 10:00:00", "2020-06-02 10:00:00", "2020-01-01 11:00:00"]
    frames = [spark.createDataFrame([_message(d, i)], FEED_SCHEMA) for i, d in enumerate(dates)]
    _write_arrivals(spark, frames, f"{work}/feed")
    feed = read_feed_stream(spark, f"{work}/feed", options={"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"})
    run_to_table(sliding_sentiment(decode_feed(feed)), f"{work}/table", f"{work}/cp", mode=mode)
    rows = current_rows(spark, f"{work}/table", mode).collect()
    assert len(rows) == windows
    jan = [r.review_count for r in rows if r.window_start.month in (12, 1) and r.window_start.year in (2019, 2020)
           and r.window_end.month == 1]
    assert jan and set(jan) == {jan_count}


def test_feed_ingest_survives_restarts(spark, sf001):
    work = tempfile.mkdtemp(prefix="ingest-")
    feed = spark.read.parquet(f"{sf001}/review_feed.parquet")
    parts = feed.randomSplit([0.3, 0.3, 0.4], seed=5)
    result = None
    for i, part in enumerate(parts, start=1):
        part.coalesce(1).write.parquet(f"{work}/feed/arrival={i}")
        source = read_feed_stream(spark, f"{work}/feed", options={"recursiveFileLookup": "true"})
        result = pulse_plan.ingest_feed(spark, source, f"{work}/ingest")
    keys = result.groupBy("partition", "offset").count()
    assert keys.where("count > 1").count() == 0
    assert result.count() == feed.count()


def test_feed_decode_matches_python_json(spark, sf001):
    rows = pulse_plan.feed_message_decode(spark, sf001).collect()
    raw = {(r.partition, r.offset): bytes(r.value) for r in spark.read.parquet(f"{sf001}/review_feed.parquet").collect()}
    fields = ["business_id", "user_id", "stars", "text", "date", "stream_timestamp"]
    for row in rows:
        try:
            obj = json.loads(raw[(row.partition, row.offset)].decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            obj = None
        if not isinstance(obj, dict):
            assert all(getattr(row, f) is None for f in fields)
            continue
        for f in ("business_id", "user_id", "text", "date", "stream_timestamp"):
            want = obj.get(f)
            assert getattr(row, f) == (want if want is None or isinstance(want, str) else getattr(row, f))
        want_stars = obj.get("stars")
        if isinstance(want_stars, (int, float)) and not isinstance(want_stars, bool):
            assert row.stars == pytest.approx(float(want_stars))


def test_running_pulse_shows_all_that_has_arrived(spark, sf0001):
    feed, work = spark.read.parquet(f"{sf0001}/review_feed.parquet"), tempfile.mkdtemp(prefix="live-")
    arrivals = [feed.where("offset % 3 = 0").repartition(4), feed.where("offset < 0"), feed.where("offset % 3 = 1").coalesce(1), feed.where("offset % 3 = 2")]
    arrivals[1].write.parquet(f"{work}/feed/arrival=0")
    baseline = spark.createDataFrame([("2021-01", 0.7, 3)], BASELINE_SCHEMA)
    source = read_feed_stream(spark, f"{work}/feed", options={"recursiveFileLookup": "true", "maxFilesPerTrigger": "3"})
    query = pulse_plan.start_pulse(source, baseline, f"{work}/pulse", trigger={"processingTime": "0 seconds"})
    try:
        seen = None
        for i, arrival in enumerate(arrivals, 1):
            arrival.write.parquet(f"{work}/feed/arrival={i}")
            query.processAllAvailable()
            assert query.isActive
            seen = arrival if seen is None else seen.union(arrival)
            shown = pulse_plan.read_pulse_snapshot(spark, f"{work}/pulse")
            expected = pulse(sliding_by_day(add_sentiment(decode_feed(seen), "text"), "event_time"), baseline)
            assert_same_rows(shown, [tuple(r) for r in expected.collect()])
    finally:
        query.stop()


def test_a_filtered_message_is_parsed_once(spark, sf0001):
    decoded = decode_feed(spark.read.parquet(f"{sf0001}/review_feed.parquet"))
    plan = decoded.where("event_time IS NOT NULL AND text != ''")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_day_totals_parse_each_message_once(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/review_feed.parquet")
    for spread_over in (None, 3):
        plan = daily_sentiment(decode_feed(feed), spread_over=spread_over)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1
