"""Physical plans: pushdown, pruning, broadcast behind a size check, no needless shuffles."""

from __future__ import annotations

from gapmap.operators.sentiment import sliding_by_day
from gapmap.plans import cities, sentiment
from gapmap.session import broadcast_if_small, spread


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_routing_broadcasts_the_index_and_prunes_review_columns(spark, sf001):
    plan = physical(cities.route_by_city(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<review_id:string,business_id:string>" in plan


def test_region_filter_reaches_the_scan(spark, sf001):
    plan = physical(cities.us_state_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(state), In(state," in plan or "PushedFilters: [In(state," in plan


def test_city_filter_reaches_the_scan(spark, sf001):
    from gapmap.plans import zoning

    assert "EqualTo(city,Calder Springs)" in physical(zoning.zone_points(spark, sf001))


def test_spread_only_widens_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 10**9, numPartitions=cores * 2)  # 8 GB: a full split for every core and more
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == cores


def test_broadcast_needs_a_small_estimate(spark, sf001):
    small = spark.read.parquet(f"{sf001}/listings.parquet").select("id")
    assert "broadcast" in broadcast_if_small(small)._jdf.queryExecution().analyzed().toString().lower()
    assert broadcast_if_small(small, limit=0) is small


def test_sliding_windows_aggregate_per_day_before_expanding(spark, sf001):
    scored = sentiment.scored_reviews(spark, sf001)
    plan = physical(sliding_by_day(scored, "ts", 30))
    generate = plan.index("Generate explode")
    first_agg_below = plan.find("HashAggregate", generate)
    assert first_agg_below > generate
