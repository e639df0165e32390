"""Gap-free numbering of rows in a global order without a single-partition window.

A global ``row_number()`` window moves every row into one task.  Here the
rows are range-partitioned and sorted (``orderBy``), materialised once by a
reliable checkpoint in the shared folder, and numbered as the row's place
inside its partition plus the number of rows in all earlier partitions.  Only
one count per partition reaches a window, so no task ever holds more than its
own partition.  The result keeps the sorted partitions in order, so writing it
produces files in numbering order without another sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapmap.session import shared_dir


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "seq") -> DataFrame:
    """``df`` with a 0-based ``name`` column following ``order``; rows equal in ``order`` are numbered in any order."""
    shared_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .persist(StorageLevel.DISK_ONLY)
    )
    # Persisting first makes the sort run once: the checkpoint writes from the stored blocks.
    sorted_rows = tagged.checkpoint()
    tagged.unpersist()
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    in_part = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = sorted_rows.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + in_part)
    return numbered.drop("_part", "_row_id", "_offset")
