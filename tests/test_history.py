"""Merging feed messages into the review history, against a plain merge, and again into its own result."""

from __future__ import annotations

import datetime as dt
import json

from gapmap.plans.history import merge_reviews
from gapmap.sources.readers import REVIEW_SCHEMA
from gapmap.sources.writers import read_written
from support import as_multiset

FEED = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def test_latest_message_replaces_a_review(spark, tmp_path):
    review = lambda key, text, stars=None: (key, "u", "b", stars, None, None, None, text, "2020-01-01 10:00:00")
    history = spark.createDataFrame([review("r1", "old", 5.0), review("r2", "kept"), review("r2", "kept"), review("r3", "old"), review("R1", "other case")], REVIEW_SCHEMA)
    # Made-up messages, some broken on purpose.
    body = lambda key, **more: json.dumps({"review_id": key, "user_id": "u", "business_id": "b"} | more)
    sent = [
        (body("r1", text="second", stars=1), 0, 5, 2), (body("r1", text="first", stars=2), 0, 9, 1), (body("r3"), 1, 1, 1),
        (body("r4", text="tie, low"), 0, 3, 3), (body("r4", text="tie, high"), 1, 2, 3), (body("r5", user_id=None), 0, 4, 4),
        ("{broken", 0, 6, 5), (body(7), 0, 7, 6), ("", 0, 8, 7), (body("r6", stars="five"), 1, 3, 8),
    ]
    hour = lambda n: dt.datetime(2024, 3, 1, n)
    feed = spark.createDataFrame([(None, bytearray(v.encode()), "t", p, o, hour(h), 0) for v, p, o, h in sent] + [(None, None, "t", 2, 0, hour(0), 0)], FEED)
    merged = merge_reviews(history, feed.repartition(4), str(tmp_path))
    found = {r.review_id: (r.text, r.stars, r.from_feed) for r in merged.collect()}
    assert found == {"r1": ("second", 1.0, True), "r2": ("kept", None, False), "r3": (None, None, True), "R1": ("other case", None, False),
                     "r4": ("tie, high", None, True), "r6": (None, None, True)}
    aside = read_written(spark, f"{tmp_path}/quarantine")
    assert aside.columns == feed.columns and aside.count() == 5

    fields, before = REVIEW_SCHEMA.fieldNames(), None
    for _ in range(3):
        again = merge_reviews(merged, feed, str(tmp_path))
        before = before or as_multiset(tuple(r) for r in merged.select(fields).collect())
        assert as_multiset(tuple(r) for r in again.select(fields).collect()) == before
        merged = again
