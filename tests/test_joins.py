"""The hot-key join equals the plain join, also when the dimension is too big to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gapmap.operators.joins import hot_keys, skewed_join
from gapmap.operators.regions import US_STATES
from gapmap.operators.routing import kept_index
from support import assert_same_rows


def test_hot_business_is_found(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/review.parquet")
    top = reviews.groupBy("business_id").count().orderBy(F.desc("count")).first()
    assert top.business_id in hot_keys(reviews, "business_id", fraction=0.5)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(spark, sf001, how):
    reviews = spark.read.parquet(f"{sf001}/review.parquet")
    index = kept_index(spark.read.parquet(f"{sf001}/business.parquet"), US_STATES, 10)
    split = skewed_join(reviews, index, "business_id", how, limit=0, fraction=0.5)
    assert "Union" in split._jdf.queryExecution().optimizedPlan().toString()
    plain = reviews.join(index, "business_id", how)
    assert_same_rows(split.select(*plain.columns), plain.collect())


def test_null_keys_survive_a_left_split_join(spark):
    big = spark.createDataFrame([("a",)] * 50 + [(None,), ("b",)], "k string")
    small = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    got = skewed_join(big, small, "k", "left", limit=0, fraction=1.0, hot_share=0.5)
    assert_same_rows(got, [("a", 1)] * 50 + [(None, None), ("b", 2)])
