"""The review message feed: decoding, encoding, and reading it as a stream.

Messages are unkeyed UTF-8 JSON values as a broker delivers them, with
``topic``, ``partition``, ``offset`` and ``timestamp`` columns.  The same
decoder serves batch tables and streams.  A file folder with the broker's
columns (Parquet, one file per arrival) stands in for the broker offline;
``format="kafka"`` reads a real topic when the Kafka connector is on the
classpath.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from gapmap.functions.values import parse_event_time

# Fields a review message is declared to carry; other keys are ignored.
MESSAGE_SCHEMA = StructType([
    StructField("business_id", StringType()),
    StructField("user_id", StringType()),
    StructField("stars", DoubleType()),
    StructField("text", StringType()),
    StructField("date", StringType()),
    StructField("stream_timestamp", StringType()),
])

# Columns of a broker record.
FEED_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

DECODED_COLUMNS = [
    "partition", "offset", "business_id", "user_id", "stars", "text", "date", "stream_timestamp", "event_time",
]


def decode_message(value: Column) -> Column:
    """Bytes -> JSON -> the declared fields, by exact key.

    A value that is not exactly one complete JSON object gives null in every field.
    """
    return one_object(value.cast("string"), MESSAGE_SCHEMA)


def one_object(text: Column, schema: StructType) -> Column:
    """The fields of a text that is one JSON object and nothing else; null otherwise.

    Read as the only item of a list, an object followed by anything is malformed or not alone.  Single quotes and
    texts such as ``NaN`` for numbers are not JSON.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), strict)
    # Filtered inside another list, the items are parsed once for both the test and the result.
    single = F.get(F.filter(F.array(items), lambda x: F.size(x) == 1), F.lit(0))
    return F.when(text.rlike(r"(?s)^\s*\{.*\}\s*$"), F.get(single, F.lit(0)))


def decode_feed(feed: DataFrame) -> DataFrame:
    """One row per message with partition, offset, the declared fields and ``event_time``."""
    # Filters on the fields stay above an explode. Moved below the decoding, they would parse each message again.
    decoded = feed.select("partition", "offset", F.explode_outer(F.array(decode_message(F.col("value")))).alias("m"))
    return decoded.select(
        "partition", "offset",
        *[F.col("m")[f.name].alias(f.name) for f in MESSAGE_SCHEMA.fields],
        parse_event_time(F.col("m")["date"]).alias("event_time"),
    )


def send_time_text(sent_at: dt.datetime) -> str:
    """A send time as ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` in UTC (naive times are taken as UTC)."""
    if sent_at.tzinfo is not None:
        sent_at = sent_at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return sent_at.strftime("%Y-%m-%dT%H:%M:%S.%f")


def encode_message(df: DataFrame, stamp: Column) -> Column:
    """Every column of ``df`` plus ``stream_timestamp`` (text) as one JSON object; nulls written as null."""
    return F.to_json(
        F.struct(*[F.col(c) for c in df.columns], stamp.cast("string").alias("stream_timestamp")),
        {"ignoreNullFields": "false"},
    )


def read_feed_stream(
    spark: SparkSession,
    path: str | None = None,
    format: str = "parquet",
    starting_offsets: str = "earliest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """The feed as a streaming DataFrame with the broker's columns.

    ``format="kafka"`` subscribes through ``options`` (bootstrap servers,
    topic) from ``starting_offsets``.  Any file format reads the files at
    ``path`` with ``FEED_SCHEMA``: the files already there form the first
    batches, later files the following ones (``maxFilesPerTrigger`` in
    ``options`` bounds a batch).
    """
    reader = spark.readStream.format(format)
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("startingOffsets", starting_offsets)
        return reader.options(**opts).load()
    if starting_offsets != "earliest":
        raise ValueError("a file feed always starts from its earliest file; use format='kafka' for other offsets")
    return reader.schema(FEED_SCHEMA).options(**opts).load(path)
