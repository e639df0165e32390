"""Table access by name under a root folder holding one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VENUE_ENTITIES = ("business", "review", "tip", "checkin", "photo", "user")

# Table holding each venue entity; users live in the ``reviewer`` table.
ENTITY_TABLES = {
    "business": "business",
    "review": "review",
    "tip": "tip",
    "checkin": "checkin",
    "photo": "photo",
    "user": "reviewer",
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def entity(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the table holding venue entity ``name``."""
    return table(spark, root, ENTITY_TABLES[name])
