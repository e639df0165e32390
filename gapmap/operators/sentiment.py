"""Sentiment aggregates: monthly means, sliding 30-day windows, lodging baselines.

Scores come from ``gapmap.functions.sentiment.add_sentiment``.  Aggregates are plain ``groupBy``s, partially aggregated before
the shuffle, so a month or window holding a third of all reviews costs one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmap.functions.labels import sentiment_gap, tourism_status
from gapmap.functions.sentiment import add_sentiment
from gapmap.functions.values import year_month
from gapmap.operators.joins import skewed_join
from gapmap.session import broadcast_if_small, spread

BASELINE_SCHEMA = "year_month string, airbnb_avg_sentiment double, airbnb_review_count bigint"
SECONDS_PER_DAY = 86_400


def ensure_column(df: DataFrame, name: str = "comments", default: str = "") -> DataFrame:
    """Add ``name`` as a constant when the input lacks it (lodging files without comments)."""
    return df if name in df.columns else df.withColumn(name, F.lit(default))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str | None = None) -> DataFrame:
    """Bernoulli sample: each row, each repeat separately, kept with probability ``fraction``.

    Repeatable for the same input, seed and partitioning.  With ``key`` the
    decision is a hash threshold on that column instead, so the sample does
    not depend on partitioning (rows equal in ``key`` are kept or dropped
    together).
    """
    if fraction >= 1.0:
        return df
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    unit = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return df.where(unit < fraction)


def reviews_of_listings(stay_reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Lodging reviews of known listings as ``(id, date, text)``; a listing id listed k times gives k rows.

    The listing side carries only its id and is broadcast when small; else
    the hot listings are split off, so a listing holding many reviews causes
    no skew.
    """
    ids = listings.select(F.col("id").alias("listing_id")).where(F.col("listing_id").isNotNull())
    joined = skewed_join(stay_reviews, ids, "listing_id", "inner")
    return joined.select("id", "date", F.col("comments").alias("text"))


def monthly_sentiment(scored: DataFrame, time_col: str, avg_name: str, count_name: str) -> DataFrame:
    """Mean score and row count per ``yyyy-MM`` of ``time_col``."""
    return (
        scored.withColumn("year_month", year_month(F.col(time_col)))
        .groupBy("year_month")
        .agg(F.avg("sentiment").alias(avg_name), F.count("*").alias(count_name))
    )


def stay_baseline(stay_reviews: DataFrame, listings: DataFrame, fraction: float = 0.1, seed: int = 42,
                  lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Monthly lodging sentiment of a sample of reviews of known listings.

    The count is that of the sample, not scaled up.
    """
    sampled = sample_rows(ensure_column(stay_reviews, "comments", ""), fraction, seed)
    joined = reviews_of_listings(spread(sampled), listings)
    scored = add_sentiment(joined, "text", lexicon=lexicon)
    return monthly_sentiment(scored, "date", "airbnb_avg_sentiment", "airbnb_review_count")


def empty_baseline(spark: SparkSession) -> DataFrame:
    """A typed empty baseline, so the pulse can run without lodging data."""
    return spark.createDataFrame([], BASELINE_SCHEMA)


def compare_months(venue: DataFrame, stay: DataFrame) -> DataFrame:
    """Venue months left-joined with lodging months: gap (stay minus venue) and tourism status."""
    joined = venue.join(broadcast_if_small(stay), "year_month", "left")
    stay_avg, venue_avg = F.col("airbnb_avg_sentiment"), F.col("yelp_avg_sentiment")
    return joined.select(
        "year_month", "yelp_avg_sentiment", "airbnb_avg_sentiment", "yelp_review_count", "airbnb_review_count",
        sentiment_gap(stay_avg, venue_avg).alias("sentiment_gap"),
        tourism_status(stay_avg, venue_avg).alias("tourism_status"),
    )


def day_totals(scored: DataFrame, ts_col: str = "ts") -> DataFrame:
    """``(day, total, n)``: the summed score and the number of rows of each UTC day, counted from 1970."""
    day = F.floor(F.unix_micros(F.col(ts_col)) / (SECONDS_PER_DAY * 1_000_000)).cast("bigint")
    return scored.where(F.col(ts_col).isNotNull()).groupBy(day.alias("day")).agg(F.sum("sentiment").alias("total"), F.count("*").alias("n"))


def windows_of_days(per_day: DataFrame, size_days: int = 30) -> DataFrame:
    """Mean score and count over ``[s, s + size_days)`` for every UTC midnight ``s``, from day totals."""
    expanded = per_day.select(
        F.explode(F.sequence(F.col("day") - (size_days - 1), F.col("day"))).alias("start_day"), "total", "n"
    )
    windows = expanded.groupBy("start_day").agg(F.sum("total").alias("total"), F.sum("n").alias("review_count"))
    start = F.timestamp_seconds(F.col("start_day") * SECONDS_PER_DAY)
    return windows.select(
        start.alias("window_start"),
        F.timestamp_seconds((F.col("start_day") + size_days) * SECONDS_PER_DAY).alias("window_end"),
        "review_count",
        (F.col("total") / F.col("review_count")).alias("avg_sentiment"),
    )


def sliding_by_day(scored: DataFrame, ts_col: str = "ts", size_days: int = 30) -> DataFrame:
    """Equal to ``groupBy(window(ts, "30 days", "1 day"))`` but cheaper.

    Rows are first summed per day (one partial row per day and task), and only the day totals are expanded into their
    ``size_days`` windows.
    """
    return windows_of_days(day_totals(scored, ts_col), size_days)
