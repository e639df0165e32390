"""gapmap: find places where visitor demand and lodging supply are out of step, on Spark.

Subpackages:

- ``functions``: ``Column -> Column`` helpers (text cleaning, sentiment, prices, dates, labels).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (regions, routing, zones, models).
- ``sources``: table scans and sinks (Parquet, CSV, JSON lines, message feeds).
- ``streaming``: Structured Streaming jobs over the review feed.
- ``plans``: end-to-end jobs, each a function of ``(spark, root)`` over the tables under ``root``.
"""
