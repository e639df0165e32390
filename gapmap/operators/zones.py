"""Location zones: points, nearest-centre assignment and per-zone demand and supply.

Assignment to a small set of centres is an array expression per point
(``array_min`` over ``(distance, zone_id)`` structs), so it needs neither a
join nor a shuffle and stays inside whole-stage code generation.  The centre
set is bounded by the zone count k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmap.functions.values import checkin_count, parse_price, revenue_proxy
from gapmap.session import broadcast_if_small

Centre = tuple[int, float, float]


def grid_centres(rows: int = 7, cols: int = 5, lat0: float = 36.02, lon0: float = -86.98,
                 dlat: float = 0.04, dlon: float = 0.08) -> list[Centre]:
    """A rows x cols grid of centres: zone ``cols*i + j`` at ``(lat0 + dlat*i, lon0 + dlon*j)``."""
    return [(cols * i + j, lat0 + dlat * i, lon0 + dlon * j) for i in range(rows) for j in range(cols)]


def has_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose two coordinates are both numbers (not null, not NaN); no range check."""
    return df.where(
        F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    )


def valid_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Cast both coordinates to double, then keep rows where both are numbers."""
    return has_coordinates(
        df.withColumn(lat, F.col(lat).try_cast("double")).withColumn(lon, F.col(lon).try_cast("double")),
        lat, lon,
    )


def all_points(business: DataFrame, listings: DataFrame) -> DataFrame:
    """UNION ALL of located businesses and located listings as ``(source, id, latitude, longitude)``.

    Repeats stay: equal points weigh the clustering.
    """
    biz = has_coordinates(business).select(
        F.lit("business").alias("source"), F.col("business_id").alias("id"), "latitude", "longitude"
    )
    lst = has_coordinates(listings).select(
        F.lit("listing").alias("source"), F.col("id").cast("string").alias("id"), "latitude", "longitude"
    )
    return biz.unionByName(lst)


def centre_array(centres: Sequence[Centre]) -> Column:
    return F.array(*[
        F.struct(F.lit(int(z)).alias("zone_id"), F.lit(float(a)).alias("lat"), F.lit(float(o)).alias("lon"))
        for z, a, o in centres
    ])


def nearest_zone(lat: Column, lon: Column, centres: Sequence[Centre] | Column) -> Column:
    """Zone id of the nearest centre in plain degrees; ties go to the least zone id.

    Centres may also be an array column of ``(zone_id, lat, lon)``, so that rows can have centres of their own.
    """
    def scored(c: Column) -> Column:
        dlat = lat - c["lat"]
        dlon = lon - c["lon"]
        return F.struct((dlat * dlat + dlon * dlon).alias("d"), c["zone_id"].alias("zone_id"))

    array = centres if isinstance(centres, Column) else centre_array(centres)
    return F.array_min(F.transform(array, scored))["zone_id"]


def assign_zones(df: DataFrame, centres: Sequence[Centre], lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``zone_id`` to located rows; rows without coordinates drop."""
    return has_coordinates(df, lat, lon).withColumn("zone_id", nearest_zone(F.col(lat), F.col(lon), centres))


def centres_frame(spark, centres: Sequence[Centre]) -> DataFrame:
    """The centres as a table ``(zone_id, center_lat, center_lon)``."""
    return spark.createDataFrame(
        [(int(z), float(a), float(o)) for z, a, o in centres],
        "zone_id int, center_lat double, center_lon double",
    )


def business_checkins(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Each business row with its check-in count, 0 without a check-in row or with a null list.

    A business with k check-in rows appears k times.
    """
    counts = checkin.select("business_id", checkin_count(F.col("date")).alias("checkin_count"))
    return business.join(counts, "business_id", "left").withColumn(
        "checkin_count", F.coalesce(F.col("checkin_count"), F.lit(0))
    )


def priced_listings(listings: DataFrame) -> DataFrame:
    """Listings with ``price_clean`` and ``est_monthly_revenue``."""
    priced = listings.withColumn("price_clean", parse_price(F.col("price")))
    return priced.withColumn(
        "est_monthly_revenue", revenue_proxy(F.col("price_clean"), F.col("reviews_per_month"))
    )


def zone_demand(business_zoned: DataFrame, by: Sequence[str] = ("zone_id",)) -> DataFrame:
    """Per zone: business rows, mean stars, sum of reviews and of check-ins."""
    return business_zoned.groupBy(*by).agg(
        F.count("*").alias("total_businesses"),
        F.avg("stars").alias("avg_biz_stars"),
        F.sum("review_count").alias("total_biz_reviews"),
        F.sum("checkin_count").cast("bigint").alias("total_checkins"),
    )


def zone_supply(listings_zoned: DataFrame, by: Sequence[str] = ("zone_id",)) -> DataFrame:
    """Per zone: distinct listings, mean nightly price and mean revenue estimate (nulls skipped)."""
    return listings_zoned.groupBy(*by).agg(
        F.count_distinct("id").alias("airbnb_listing_count"),
        F.avg("price_clean").alias("avg_nightly_price"),
        F.avg("est_monthly_revenue").alias("avg_actual_revenue"),
    )


def fill_zero(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Null (and NaN) numbers become 0 in ``cols`` (default: every numeric column); strings are untouched."""
    return df.na.fill(0, subset=list(cols)) if cols is not None else df.na.fill(0)


FEATURE_COLUMNS = [
    "zone_id", "total_businesses", "avg_biz_stars", "total_biz_reviews", "total_checkins",
    "airbnb_listing_count", "avg_nightly_price", "avg_actual_revenue", "center_lat", "center_lon",
]


def zone_features(demand: DataFrame, supply: DataFrame, centres: DataFrame) -> DataFrame:
    """Demand, supply and centre of each zone holding both; null numbers become 0.

    Both sides have at most one row per zone, so the joins are tiny.
    """
    joined = demand.join(supply, "zone_id", "inner").join(broadcast_if_small(centres), "zone_id", "inner")
    return fill_zero(joined).select(*FEATURE_COLUMNS)
