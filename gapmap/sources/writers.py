"""Sinks: partitioned Parquet, per-folder JSON lines and single-file CSV snapshots.

Row counts come from the writes themselves: ``DataFrame.observe`` collects
them while the write job runs, so no second pass over the data is needed.
The observation sits in the writing stage (after any rebalancing shuffle),
whose task results are applied once even when executors are lost and
earlier stages are recomputed.
Partitioned writes first rebalance rows on the partition columns, so each task
writes few folders while adaptive execution splits a hot value (one city, year
or state may hold a third of the rows) over several tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from gapmap.session import partition_values_as_text
from gapmap.sources.versions import current_version, drop_replaced, new_version


def _write_counted(df: DataFrame, folders: Sequence[str], write: Callable[[DataFrameWriter, str], None], path: str,
                   **counts: Column) -> dict[str, int]:
    """Write ``df`` as the new version of ``path``, one folder per value of ``folders``; ``rows`` written and further ``counts``."""
    spark = df.sparkSession
    balanced = df.hint("rebalance", *folders) if folders else df
    counted = Observation(f"write_{uuid.uuid4().hex[:8]}")
    counts = {"rows": F.count(F.lit(1)), **counts}
    writer = balanced.observe(counted, *(x.alias(name) for name, x in counts.items())).write
    write(writer.partitionBy(*folders) if folders else writer, new_version(spark, path))
    drop_replaced(spark, path)
    try:
        return {name: int(counted.get[name]) for name in counts}
    except (KeyError, Py4JJavaError):  # the optimiser drops the plan of an input that it knows to be empty
        return dict.fromkeys(counts, 0)


#: Ends the name of a column that repeats a folder column, since a folder can't tell an empty value from null.
BESIDE = "__value"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as the new version of ``path``, as Parquet partitioned by ``partition_by``; rows written."""
    return write_parquet_counted(df, path, partition_by)["rows"]


def write_parquet_counted(df: DataFrame, path: str, partition_by: Sequence[str] = (), **counts: Column) -> dict[str, int]:
    """As ``write_parquet``, with further ``counts`` taken while writing."""
    beside = {f"{c}{BESIDE}": F.col(c) for c in partition_by}
    return _write_counted(df.withColumns(beside) if beside else df, partition_by, lambda writer, to: writer.parquet(to), path, **counts)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """The current version of what ``write_parquet`` wrote, empty values and nulls apart."""
    rows = spark.read.parquet(current_version(spark, path))
    beside = [c for c in rows.columns if c.endswith(BESIDE)]
    return rows.withColumns({c.removesuffix(BESIDE): F.col(c) for c in beside}).drop(*beside)


def json_line(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Each row as one JSON object holding ``columns`` (default all), nulls written as null."""
    cols = list(columns) if columns is not None else df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def write_lines(lines: DataFrame, path: str, folder_col: str | None = None) -> int:
    """Write the ``value`` column as the new version of ``path``, as text lines, one folder per ``folder_col`` value; lines written.

    Folders are named by the true value (Spark escapes ``/`` and other special
    characters), so values that would sanitise alike stay apart.
    """
    return _write_counted(lines, [folder_col] if folder_col else [], lambda writer, to: writer.text(to), path)["rows"]


def folder_counts(spark: SparkSession, path: str, fmt: str, folders: Sequence[str]) -> DataFrame:
    """Rows for each combination of folder values of a written dataset, values as text; an empty value and null are both null.

    For Parquet only the file footers are read (a count needs no column).
    """
    path = current_version(spark, path)
    with partition_values_as_text(spark):
        data = spark.read.option("basePath", path).format(fmt).load(path)
    return data.groupBy(*(F.col(x).cast("string").alias(x) for x in folders)).agg(F.count("*").alias("rows"))


def partition_counts(spark: SparkSession, path: str, fmt: str, part_col: str) -> DataFrame:
    """``(part, rows)`` for each value of a dataset's one folder column; an empty value and null are both empty."""
    counts = folder_counts(spark, path, fmt, [part_col])
    return counts.select(F.coalesce(part_col, F.lit("")).alias("part"), "rows")


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Replace the result at ``path`` with ``df`` as exactly one CSV file with a header.

    Fields with commas, quotes or line breaks are quoted with doubled quotes;
    null is an empty field.  Only for small results: one task writes the file.
    """
    spark = df.sparkSession
    (
        df.coalesce(1)
        .write.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(new_version(spark, path))
    )
    drop_replaced(spark, path)
