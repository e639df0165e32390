"""City index and routing of venue entities to cities.

The index maps each business id to exactly one kept city, so routing any
entity is a single equi-join on ``business_id``.  The index holds one row per
business; it is broadcast only when its size estimate is small, otherwise the
join splits off the hot businesses (one may hold a tenth of all reviews) and
shuffle-joins the rest (see ``gapmap.operators.joins``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapmap.operators.regions import US_STATES, city_name, filter_cities, filter_region
from gapmap.operators.joins import skewed_join


def city_index(business: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Distinct ``(city, business_id)`` pairs, null city as ``Unknown``, optionally within a region."""
    return (
        filter_region(business, codes)
        .select(city_name(F.col("city")).alias("city"), "business_id")
        .distinct()
    )


def city_sizes(index: DataFrame) -> DataFrame:
    """Distinct businesses per city of a city index (already distinct pairs)."""
    return index.groupBy("city").agg(F.count("*").alias("businesses"))


def large_cities(index: DataFrame, min_businesses: int = 100) -> DataFrame:
    """Cities with at least ``min_businesses`` distinct businesses."""
    return city_sizes(index).where(F.col("businesses") >= min_businesses)


def top_cities(index: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with most businesses, ties by city name; ``rank`` is 1-based.

    The ranking runs over one row per city, a small relation, and ``limit``
    after ``orderBy`` is planned as a top-k without a full sort.
    """
    ranked = city_sizes(index).orderBy(F.desc("businesses"), F.asc("city")).limit(n)
    # The window orders at most n rows in one partition.
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("businesses"), F.asc("city"))).cast("int").alias("rank"),
        "city",
        "businesses",
    )


def kept_index(
    business: DataFrame,
    codes: Sequence[str] | None = US_STATES,
    min_businesses: int = 0,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """``(business_id, city)`` unique on ``business_id``: each indexed business's kept city.

    A city is kept when it is on the allow-list (if any) and has at least
    ``min_businesses`` distinct businesses.  A business indexed under several
    kept cities goes to the least city name.
    """
    index = filter_cities(city_index(business, codes), cities)
    if min_businesses > 0:
        index = index.join(large_cities(index, min_businesses).select("city"), "city", "left_semi")
    return index.groupBy("business_id").agg(F.min("city").alias("city"))


def route_by_city(records: DataFrame, index: DataFrame, key: str = "business_id") -> DataFrame:
    """Attach the one kept city of each record's business; records of other businesses drop.

    The index is broadcast when small; otherwise the hot businesses are split
    off and joined against a broadcast of their own index rows.
    """
    return skewed_join(records, index, key, "inner")


def city_users(routed_reviews: DataFrame) -> DataFrame:
    """Distinct ``(city, user_id)`` among routed reviews with a user id."""
    return routed_reviews.where(F.col("user_id").isNotNull()).select("city", "user_id").distinct()


def route_users(users: DataFrame, pairs: DataFrame) -> DataFrame:
    """Copy each user row into every city where the user wrote a routed review."""
    return users.join(pairs, "user_id", "inner")


def user_footprint(routed_reviews: DataFrame) -> DataFrame:
    """Per user: distinct cities, routed reviews and the least city name."""
    return (
        routed_reviews.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("city").alias("cities"),
            F.count("*").alias("reviews"),
            F.min("city").alias("first_city"),
        )
    )
