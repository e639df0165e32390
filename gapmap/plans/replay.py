"""Replay of venue reviews as feed messages, for driving the review stream from history.

Messages are unkeyed JSON values holding every review column plus the send
time, numbered in date order (dates compared as text, null dates last, ties
by review id).  The numbering is a distributed sort plus per-partition
offsets, so no task holds more than its own share of the reviews.  The
messages are published to the sink in that order, without pacing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmap.operators.ordering import number_rows
from gapmap.session import run_dir, use_utc
from gapmap.sources.messages import encode_message, send_time_text
from gapmap.sources.tables import table

DEFAULT_SENT_AT = dt.datetime(2024, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def replay_messages(reviews: DataFrame, sent_at: dt.datetime = DEFAULT_SENT_AT) -> DataFrame:
    """``(seq, review_id, value)``: one message per review row, numbered from 0 in date order."""
    stamp = F.lit(send_time_text(sent_at))
    messages = reviews.select("review_id", "date", encode_message(reviews, stamp).alias("value"))
    numbered = number_rows(messages, [F.col("date").asc_nulls_last(), F.col("review_id").asc_nulls_last()])
    return numbered.select("seq", "review_id", "value")


def publish(messages: DataFrame, sink: str, format: str = "text", options: dict | None = None) -> None:
    """Write the messages' values to ``sink`` in ``seq`` order.

    ``format="kafka"`` publishes to a topic through ``options``; a file
    format writes one file per partition, and the partitions of
    ``replay_messages`` are already in ``seq`` order (sorted within), so no
    second global sort is needed.
    """
    ordered = messages.sortWithinPartitions("seq")
    if format == "kafka":
        ordered.select("value").write.format("kafka").options(**(options or {})).save()
    else:
        ordered.select("value").write.format(format).options(**(options or {})).save(sink)


def review_replay_publish(spark: SparkSession, root: str, sent_at: dt.datetime = DEFAULT_SENT_AT) -> DataFrame:
    """Number the venue reviews as messages in date order and publish them to a message folder."""
    use_utc(spark)
    messages = replay_messages(table(spark, root, "review"), sent_at)
    publish(messages, f"{run_dir(spark, 'replay')}/messages")
    return messages
