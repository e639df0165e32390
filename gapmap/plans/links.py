"""Lodging link catalogue: data-file links of US and Canadian cities and the downloads still to fetch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gapmap.operators.links import dataset_links, download_targets, existing_targets
from gapmap.session import run_dir
from gapmap.sources.tables import table


def lodging_link_catalogue(spark: SparkSession, root: str, existing: Sequence[str] = ()) -> DataFrame:
    """Write the catalogue ``(city, position, url)`` of every kept link; return the targets not yet present."""
    links = dataset_links(table(spark, root, "link_pages")).cache()
    links.select("city", "position", "url").write.parquet(f"{run_dir(spark, 'link_catalogue')}/catalogue")
    targets = download_targets(links, existing_targets(spark, existing))
    return targets
