"""Structured Streaming jobs over the review feed.

- ``sliding_sentiment``: mean score and count per 30-day window sliding daily,
  on the review's own event time with a 2-hour watermark.
- ``daily_sentiment``: the same scores as one total for each day, from which all windows follow; a message changes
  one row of state instead of 30.
- ``pulse``: those windows joined with the monthly lodging baseline (a small
  static table, broadcast) on the month of the window start, with the
  sentiment gap and the tourism status.
- ``start_table``: starts a streaming frame with a checkpoint and keeps its
  result in a Parquet table under the shared folder, replacing a one-file CSV
  snapshot after each micro-batch; ``run_to_table`` also waits for its end.

Complete mode keeps every window in state, so late messages are always
counted (the watermark then only documents the expected lateness); update and
append modes let the watermark evict old windows and drop messages later than
it.  The checkpoint holds offsets and window state, so a restarted query
resumes after its last committed batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapmap.functions.labels import sentiment_gap, tourism_status
from gapmap.functions.sentiment import add_sentiment
from gapmap.functions.values import year_month
from gapmap.operators.sentiment import day_totals
from gapmap.sources.writers import write_csv_snapshot

PULSE_COLUMNS = [
    "window_start", "window_end", "year_month", "yelp_avg_sentiment", "airbnb_avg_sentiment",
    "yelp_review_count", "airbnb_review_count", "sentiment_gap", "tourism_status",
]


def sliding_sentiment(decoded: DataFrame, size: str = "30 days", slide: str = "1 day",
                      watermark: str = "2 hours", spread_over: int | None = None,
                      lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Windows ``[s, s + size)`` every ``slide`` with ``review_count`` and ``avg_sentiment``.

    Messages without an event time drop out; missing text scores 0 and counts.
    ``spread_over`` round-robins each micro-batch over that many tasks before
    scoring, for sources with fewer partitions than cores (one file, a topic
    with few partitions); leave it unset when the source is already wide.
    """
    windowed = (
        _scored(decoded, spread_over, lexicon).withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", size, slide))
        .agg(F.count("*").alias("review_count"), F.avg("sentiment").alias("avg_sentiment"))
    )
    return windowed.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "review_count", "avg_sentiment",
    )


def _scored(decoded: DataFrame, spread_over: int | None, lexicon: Mapping[str, float] | None) -> DataFrame:
    timed = decoded.where(F.col("event_time").isNotNull())
    return add_sentiment(timed.repartition(spread_over) if spread_over else timed, "text", lexicon=lexicon)


def daily_sentiment(decoded: DataFrame, spread_over: int | None = None, lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Day totals of the scores, as ``windows_of_days`` takes them; for complete mode, where no day is ever dropped."""
    return day_totals(_scored(decoded, spread_over, lexicon), "event_time")


def pulse(windows: DataFrame, baseline: DataFrame) -> DataFrame:
    """Venue windows against the lodging month of each window's start."""
    w = windows.select(
        "window_start", "window_end",
        year_month(F.col("window_start")).alias("year_month"),
        F.col("avg_sentiment").alias("yelp_avg_sentiment"),
        F.col("review_count").alias("yelp_review_count"),
    )
    joined = w.join(F.broadcast(baseline), "year_month", "left")
    stay, venue = F.col("airbnb_avg_sentiment"), F.col("yelp_avg_sentiment")
    return joined.select(
        "window_start", "window_end", "year_month", "yelp_avg_sentiment", "airbnb_avg_sentiment",
        "yelp_review_count", F.col("airbnb_review_count").cast("bigint").alias("airbnb_review_count"),
        sentiment_gap(stay, venue).alias("sentiment_gap"),
        tourism_status(stay, venue).alias("tourism_status"),
    )


def current_rows(spark: SparkSession, table_dir: str, mode: str, key: str = "window_start") -> DataFrame:
    """The result as of the last committed batch.

    Only attempts recorded under ``commits`` count, one for each batch.  In complete mode a batch holds the whole
    result, so only the newest batch is read; in update and append modes the newest row of each key wins.
    """
    commits = spark.read.parquet(f"{table_dir}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    if mode == "complete":
        newest = commits.orderBy(F.desc("batch")).first()
        return spark.read.parquet(f"{table_dir}/rows/batch={newest.batch}/attempt={newest.attempt}")
    rows = spark.read.parquet(f"{table_dir}/rows").join(F.broadcast(commits), ["batch", "attempt"], "left_semi")
    newest = Window.partitionBy(key).orderBy(F.desc("batch"))
    return rows.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank", "batch", "attempt")


def start_table(
    result: DataFrame,
    table_dir: str,
    checkpoint: str,
    mode: str = "complete",
    snapshot_dir: str | None = None,
    key: str = "window_start",
    trigger: dict | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start ``result``; by default it stops once the available input is processed, or it runs on per ``trigger``.

    ``finish`` turns each micro-batch of ``result`` into the rows to keep. Every attempt at a micro-batch writes a folder of
    its own and is then recorded in one small file.  An attempt that died before that is never
    read, whatever files it left, and of two recorded attempts at one batch
    one counts, so restarts neither lose nor double rows and nothing is
    deleted.  After each batch the snapshot at ``snapshot_dir`` is replaced. The query's ``processAllAvailable`` returns when all
    input that had arrived is in the table and the snapshot.
    """
    spark = result.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = f"a{uuid.uuid4().hex[:12]}"
        folder = f"{table_dir}/rows/batch={batch_id}/attempt={attempt}"
        (finish(batch) if finish else batch).write.parquet(folder)
        record = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch"), F.lit(attempt).alias("attempt"))
        record.coalesce(1).write.mode("append").parquet(f"{table_dir}/commits")
        if snapshot_dir is not None:
            # In complete mode a batch is the whole result.
            rows = spark.read.parquet(folder) if mode == "complete" else current_rows(spark, table_dir, mode, key)
            write_csv_snapshot(rows, snapshot_dir)

    return (
        result.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_to_table(result: DataFrame, table_dir: str, checkpoint: str, **options) -> None:
    """As ``start_table``, and wait until the query ends."""
    start_table(result, table_dir, checkpoint, **options).awaitTermination()
