"""The venue review history, kept up to date from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmap.session import run_dir
from gapmap.sources.readers import REVIEW_SCHEMA, parse_declared
from gapmap.sources.tables import table
from gapmap.sources.writers import read_written, write_parquet

#: Without these a message can't be told apart from others or be routed.
REQUIRED = ("review_id", "user_id", "business_id")


def merge_reviews(history: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Fold feed messages into the history: one current row for each ``review_id``, and ``from_feed`` tells where it came from.

    The latest usable message of a review replaces its row as a whole; a review without one keeps the row that it has. Writes the new
    history to ``<path>/history``, and messages that aren't JSON objects or lack an id, unchanged, to ``<path>/quarantine``. The history
    given may be the one at ``path``, and merging the same messages again changes no review.
    """
    spark, fields = history.sparkSession, REVIEW_SCHEMA.fieldNames()
    parsed = feed.select("*", F.struct(*parse_declared(F.col("value").cast("string"), REVIEW_SCHEMA)).alias("review"))
    usable = F.lit(True)
    for name in REQUIRED:
        usable = usable & F.col(f"review.{name}").isNotNull()
    write_parquet(parsed.where(~usable).drop("review"), f"{path}/quarantine")

    place = ["timestamp", "topic", "partition", "offset"]
    messages = parsed.where(usable).select("review.review_id", F.struct(F.lit(True).alias("from_feed"), *place, "review").alias("row"))
    unplaced = [F.lit(None).cast(feed.schema[x].dataType).alias(x) for x in place]
    known = history.select("review_id", F.struct(F.lit(False).alias("from_feed"), *unplaced, F.struct(*fields).alias("review")).alias("row"))
    # Each task first keeps the latest row that it has of a review, so a review sent very often doesn't gather in one task.
    latest = known.union(messages).groupBy("review_id").agg(F.max("row").alias("row"))
    write_parquet(latest.select("row.review.*", "row.from_feed"), f"{path}/history")
    return read_written(spark, f"{path}/history")


def review_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """The review table with all messages of the feed folded in."""
    return merge_reviews(table(spark, root, "review"), table(spark, root, "review_feed"), run_dir(spark, "history"))
