"""The sentiment pulse: venue review stream against the lodging baseline, and its dashboard views.

``sentiment_pulse_stream`` reads the review feed as a stream from its earliest
offset, scores each message, keeps 30-day windows sliding daily in complete
mode, joins the cached monthly lodging baseline and labels each window.  The
dashboard views (latest window, history, trend, severity) read its final rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapmap.functions.labels import status_severity
from gapmap.functions.numbers import round_half_away
from gapmap.operators.ordering import number_rows
from gapmap.operators.sentiment import windows_of_days
from gapmap.plans.sentiment import stay_monthly_baseline
from gapmap.session import is_folder, run_dir, use_utc
from gapmap.sources.messages import decode_feed, read_feed_stream
from gapmap.sources.readers import read_csv
from gapmap.sources.tables import table
from gapmap.sources.versions import current_version
from gapmap.streaming.pulse import current_rows, daily_sentiment, pulse, run_to_table, sliding_sentiment, start_table

FEED_TABLE = "review_feed.parquet"

PULSE_SCHEMA = (
    "window_start timestamp, window_end timestamp, year_month string, yelp_avg_sentiment double, airbnb_avg_sentiment double, "
    "yelp_review_count bigint, airbnb_review_count bigint, sentiment_gap double, tourism_status string"
)


def table_feed(spark: SparkSession, root: str, starting_offsets: str = "earliest",
               files_per_batch: int | None = None) -> DataFrame:
    """The feed table under ``root`` as a stream (a file source standing in for the broker).

    The table may be one file or a folder of part files; ``files_per_batch`` bounds what one micro-batch reads.
    """
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    path = f"{root.rstrip('/')}/{FEED_TABLE}"
    if not is_folder(spark, path):
        path, options["pathGlobFilter"] = root, FEED_TABLE
    return read_feed_stream(spark, path, starting_offsets=starting_offsets, options=options)


def start_pulse(feed: DataFrame, baseline: DataFrame, work: str, mode: str = "complete",
                spread_over: int | None = None, trigger: dict | None = None,
                lexicon: Mapping[str, float] | None = None) -> StreamingQuery:
    """Start the pulse over a feed stream; it runs on and looks for new messages every ten seconds, or per ``trigger``.

    The dashboard's rows are the current snapshot at ``<work>/snapshot``, a single CSV file (``read_pulse_snapshot``). After the
    query's ``processAllAvailable`` it holds all messages that had arrived.
    """
    decoded = decode_feed(feed)
    if mode == "complete":
        result = daily_sentiment(decoded, spread_over=spread_over, lexicon=lexicon)
        finish = lambda days: pulse(windows_of_days(days), baseline)
    else:
        result, finish = pulse(sliding_sentiment(decoded, spread_over=spread_over, lexicon=lexicon), baseline), None
    return start_table(result, f"{work}/table", f"{work}/checkpoint", mode=mode, snapshot_dir=f"{work}/snapshot", finish=finish,
                       trigger=trigger or {"processingTime": "10 seconds"})


def run_pulse(spark: SparkSession, feed: DataFrame, baseline: DataFrame, work: str, mode: str = "complete",
              spread_over: int | None = None, lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Run the pulse over a feed stream into ``work`` until the feed is drained; return the final rows."""
    start_pulse(feed, baseline, work, mode, spread_over, {"availableNow": True}, lexicon).awaitTermination()
    return current_rows(spark, f"{work}/table", mode)


def read_pulse_snapshot(spark: SparkSession, work: str) -> DataFrame:
    """The rows that a dashboard would show now."""
    return read_csv(spark, current_version(spark, f"{work}/snapshot"), schema=PULSE_SCHEMA)


def sentiment_pulse_stream(spark: SparkSession, root: str, starting_offsets: str = "earliest",
                           lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Windowed venue sentiment against the lodging baseline, streamed from the feed table."""
    use_utc(spark)
    baseline = stay_monthly_baseline(spark, root, lexicon=lexicon)
    cores = spark.sparkContext.defaultParallelism
    feed = table_feed(spark, root, starting_offsets)
    return run_pulse(spark, feed, baseline, run_dir(spark, "pulse"), spread_over=cores, lexicon=lexicon)


def sliding_feed_sentiment_stream(spark: SparkSession, root: str) -> DataFrame:
    """Sliding 30-day feed sentiment kept in complete mode, late messages included."""
    use_utc(spark)
    work = run_dir(spark, "feed_windows")
    days = daily_sentiment(decode_feed(table_feed(spark, root)), spread_over=spark.sparkContext.defaultParallelism)
    run_to_table(days, f"{work}/table", f"{work}/checkpoint", mode="complete", finish=windows_of_days)
    return current_rows(spark, f"{work}/table", "complete")


def feed_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Decoded feed messages appended to a Parquet table by a checkpointed stream."""
    use_utc(spark)
    work = run_dir(spark, "feed_ingest")
    return ingest_feed(spark, table_feed(spark, root), work)


def ingest_feed(spark: SparkSession, feed: DataFrame, work: str) -> DataFrame:
    """Append decoded messages to ``work/table`` (exactly once through the file sink's log)."""
    query = (
        decode_feed(feed).writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{work}/table")
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/table")


def feed_message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every feed message decoded into the declared review fields and an event time."""
    use_utc(spark)
    return decode_feed(table(spark, root, "review_feed"))


# ---- dashboard views over the final pulse rows ----------------------------------------

def latest_pulse(spark: SparkSession, root: str) -> DataFrame:
    """The newest window, scores to two places."""
    rows = sentiment_pulse_stream(spark, root)
    newest = rows.orderBy(F.desc("window_start")).limit(1)
    return newest.select(
        "window_start", "year_month",
        round_half_away(F.col("yelp_avg_sentiment"), 2).alias("yelp_avg_sentiment"),
        round_half_away(F.col("airbnb_avg_sentiment"), 2).alias("airbnb_avg_sentiment"),
        round_half_away(F.col("sentiment_gap"), 2).alias("sentiment_gap"),
        "tourism_status",
    )


def pulse_history(spark: SparkSession, root: str) -> DataFrame:
    """Every window, newest month first, with its 1-based position."""
    rows = sentiment_pulse_stream(spark, root)
    numbered = number_rows(rows, [F.desc("year_month"), F.desc("window_start")])
    return numbered.select((F.col("seq") + 1).cast("int").alias("position"), *[c for c in rows.columns])


def pulse_trend(spark: SparkSession, root: str) -> DataFrame:
    """Venue and lodging series by month and window."""
    return sentiment_pulse_stream(spark, root).select(
        "year_month", "window_start", "yelp_avg_sentiment", "airbnb_avg_sentiment"
    )


def pulse_status_severity(spark: SparkSession, root: str) -> DataFrame:
    """Display grade of each window's tourism status."""
    rows = sentiment_pulse_stream(spark, root)
    return rows.select("window_start", "tourism_status", status_severity(F.col("tourism_status")).alias("severity"))
