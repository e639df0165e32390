"""Intermediate tables in the cluster's shared folder: they cut lineage and survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from gapmap.session import run_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back."""
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_in_buckets(df: DataFrame, key: str, job: str) -> DataFrame:
    """As ``written``, bucketed by ``key``: later joins on it move only the other side."""
    spark = df.sparkSession
    name = f"{job}_{uuid.uuid4().hex[:12]}"
    (df.write.option("compression", "zstd").option("path", run_dir(spark, job))
       .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(name))
    return spark.table(name)
