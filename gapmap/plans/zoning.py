"""Investment map: zones over venues and listings, expected revenue and a label per zone.

Each function taking ``(spark, root)`` reads the tables under ``root`` and
returns one result.  The pipeline is:

    businesses of one city + all listings -> points -> zones (fixed grid or k-means)
    -> per-zone demand (businesses, stars, reviews, check-ins) and supply
       (listings, price, revenue estimate) -> zone features
    -> revenue model (ridge or boosted trees) -> score = predicted - actual
    -> market status (gem above +100, saturated below -100) -> report.

The scans are of the business, check-in and listing tables; everything after
zoning holds at most one row per zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmap.functions.labels import investment_score, market_status
from gapmap.functions.numbers import round_half_away
from gapmap.functions.values import checkin_count, parse_event_time, parse_price, year_month
from gapmap.operators import models, zones
from gapmap.operators.joins import skewed_join
from gapmap.operators.nearby import on_globe, within
from gapmap.session import run_dir, shared_dir, use_utc
from gapmap.sources.readers import read_csv_snapshot
from gapmap.sources.tables import table
from gapmap.sources.writers import write_csv_snapshot

DEFAULT_CITY = "Calder Springs"
GRID = zones.grid_centres()

REPORT_SCHEMA = (
    "zone_id int, center_lat double, center_lon double, market_status string, "
    "investment_potential_score double, predicted_revenue_potential double, avg_actual_revenue double, "
    "avg_nightly_price double, airbnb_listing_count bigint, total_businesses bigint, "
    "total_checkins bigint, avg_biz_rating double"
)


# ---- listing and check-in columns -------------------------------------------------

def listing_price_parse(spark: SparkSession, root: str) -> DataFrame:
    """Listing price text to a number."""
    return table(spark, root, "listings").select("id", "price", parse_price(F.col("price")).alias("price_clean"))


def listing_revenue_proxy(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue estimate of each listing: price times reviews per month."""
    priced = zones.priced_listings(table(spark, root, "listings"))
    return priced.select("id", "price_clean", "reviews_per_month", "est_monthly_revenue")


def valid_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Listings with both coordinates, no range check."""
    return zones.valid_coordinates(table(spark, root, "listings")).select("id", "latitude", "longitude")


def checkin_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of check-ins in each check-in row's list."""
    return table(spark, root, "checkin").select("business_id", checkin_count(F.col("date")).alias("checkin_count"))


def business_checkins(spark: SparkSession, root: str) -> DataFrame:
    """Every business row with its check-in count (0 without check-ins)."""
    joined = zones.business_checkins(table(spark, root, "business"), table(spark, root, "checkin"))
    return joined.select("business_id", "stars", "review_count", "checkin_count")


def listing_nearby_demand(spark: SparkSession, root: str, radius_km: float = 1.0) -> DataFrame:
    """Each located listing's revenue estimate beside the venues within walking distance: their number, stars, reviews and check-ins.

    Repeated rows of a listing or a venue count once, repeated check-in rows each time. Listings without a venue nearby stay.
    """
    once = lambda df, key, *cols: df.groupBy(key).agg(F.min(F.struct(*cols)).alias("_row")).select(key, "_row.*")
    listings = zones.priced_listings(on_globe(table(spark, root, "listings")))
    listings = once(listings, "id", "latitude", "longitude", "est_monthly_revenue")
    venues = once(on_globe(table(spark, root, "business")), "business_id", "latitude", "longitude", "stars", "review_count")
    visits = table(spark, root, "checkin").groupBy("business_id").agg(F.sum(checkin_count(F.col("date"))).alias("checkins"))
    venues = venues.join(visits, "business_id", "left").drop("business_id")
    nearby = within(listings.select("id", "latitude", "longitude"), venues, radius_km).groupBy("id").agg(
        F.count(F.lit(1)).alias("venues"), F.avg("stars").alias("avg_stars"),
        F.sum("review_count").alias("reviews"), F.sum("checkins").alias("checkins"))
    return listings.select("id", "est_monthly_revenue").join(nearby, "id", "left").fillna(0, ["venues", "reviews", "checkins"])


# ---- points and zones -------------------------------------------------------------

def city_points(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Located businesses of ``city`` stacked on all located listings."""
    business = table(spark, root, "business").where(F.col("city") == city)
    return zones.all_points(business, table(spark, root, "listings"))


def zone_points(spark: SparkSession, root: str) -> DataFrame:
    """Points for zone fitting: the city's located businesses and all located listings."""
    return city_points(spark, root)


def zone_assign_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Every point with the nearest of the 35 fixed grid centres."""
    points = city_points(spark, root)
    return points.withColumn("zone_id", zones.nearest_zone(F.col("latitude"), F.col("longitude"), GRID))


def _zoned_inputs(spark: SparkSession, root: str, centres: Sequence[zones.Centre], city: str = DEFAULT_CITY):
    business = table(spark, root, "business").where(F.col("city") == city)
    demand_rows = zones.assign_zones(zones.business_checkins(business, table(spark, root, "checkin")), centres)
    supply_rows = zones.assign_zones(zones.priced_listings(table(spark, root, "listings")), centres)
    return demand_rows, supply_rows


def zone_demand_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Venue demand per fixed-grid zone."""
    demand_rows, _ = _zoned_inputs(spark, root, GRID)
    return zones.zone_demand(demand_rows)


def zone_supply_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Lodging supply per fixed-grid zone."""
    _, supply_rows = _zoned_inputs(spark, root, GRID)
    return zones.zone_supply(supply_rows)


def features_for(spark: SparkSession, root: str, centres: Sequence[zones.Centre], city: str = DEFAULT_CITY) -> DataFrame:
    """Zone features for the given centres, checkpointed for model fitting.

    There is one row per zone, at most ``len(centres)`` rows, so they are held
    in a single partition: the models then run one task per step instead of
    scheduling many near-empty ones.
    """
    demand_rows, supply_rows = _zoned_inputs(spark, root, centres, city)
    features = zones.zone_features(
        zones.zone_demand(demand_rows), zones.zone_supply(supply_rows), zones.centres_frame(spark, centres)
    )
    shared_dir(spark)
    return features.coalesce(1).checkpoint()


def zone_features_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Feature row of each fixed-grid zone holding both businesses and listings."""
    return features_for(spark, root, GRID)


# ---- models and reports -----------------------------------------------------------

def _ridge_scored(spark: SparkSession, features: DataFrame):
    if features.isEmpty():
        return None, features.withColumn("prediction", F.lit(None).cast("double"))
    model = models.fit_ridge(features)
    return model, models.score(model, features)


def revenue_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Ridge prediction of each fixed-grid zone's revenue from its demand."""
    _, scored = _ridge_scored(spark, zone_features_fixed(spark, root))
    return scored.select("zone_id", "avg_actual_revenue", "prediction")


def ridge_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and coefficients of the ridge revenue model."""
    model, _ = _ridge_scored(spark, zone_features_fixed(spark, root))
    if model is None:
        return spark.createDataFrame([], "term string, value double")
    return models.coefficients(spark, model)


def zone_report(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The twelve report columns after those to ``keep``: label on the unrounded score, money to 2 places, rating to 1."""
    score = investment_score(F.col("prediction"), F.col("avg_actual_revenue"))
    return scored.select(
        *keep,
        F.col("zone_id").cast("int").alias("zone_id"),
        F.col("center_lat").cast("double").alias("center_lat"),
        F.col("center_lon").cast("double").alias("center_lon"),
        market_status(score).alias("market_status"),
        round_half_away(score, 2).alias("investment_potential_score"),
        round_half_away(F.col("prediction"), 2).alias("predicted_revenue_potential"),
        round_half_away(F.col("avg_actual_revenue"), 2).alias("avg_actual_revenue"),
        round_half_away(F.col("avg_nightly_price"), 2).alias("avg_nightly_price"),
        F.col("airbnb_listing_count").cast("bigint").alias("airbnb_listing_count"),
        F.col("total_businesses").cast("bigint").alias("total_businesses"),
        F.col("total_checkins").cast("bigint").alias("total_checkins"),
        round_half_away(F.col("avg_biz_stars"), 1).alias("avg_biz_rating"),
    )


def investment_map(spark: SparkSession, root: str, model: str = "linear", centres: Sequence[zones.Centre] | None = None,
                   k: int = 35, city: str = DEFAULT_CITY, snapshot: str | None = None) -> DataFrame:
    """Zones, features, expected revenue and label.

    ``centres=None`` fits k-means zones over the city's points; otherwise the
    given centres are used.  ``model`` is ``linear`` (ridge) or ``boosted``.
    With ``snapshot`` the report is also written there as one CSV file.
    """
    if centres is None:
        centres = models.zone_centres_of(models.fit_zones(city_points(spark, root, city), k=k))
    features = features_for(spark, root, centres, city)
    if model == "linear":
        _, scored = _ridge_scored(spark, features)
    elif features.isEmpty():
        scored = features.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = models.score(models.fit_boosted(features), features)
    report = zone_report(scored)
    if snapshot is not None:
        write_csv_snapshot(report, snapshot)
    return report


def zone_investment_fixed_grid(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-grid report, also written as a one-file CSV snapshot."""
    return investment_map(spark, root, centres=GRID, snapshot=f"{run_dir(spark, 'zone_report')}/snapshot")


def result_csv_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the fixed-grid report as a one-file CSV snapshot and read that file back."""
    path = f"{run_dir(spark, 'zone_report')}/snapshot"
    investment_map(spark, root, centres=GRID, snapshot=path)
    back = read_csv_snapshot(spark, path)
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in (f.split() for f in REPORT_SCHEMA.split(", "))])


def zone_map_points(spark: SparkSession, root: str) -> DataFrame:
    """One map point per reported zone at its centre, with its status and score."""
    report = investment_map(spark, root, centres=GRID)
    return report.select(
        "zone_id",
        F.col("center_lat").alias("latitude"),
        F.col("center_lon").alias("longitude"),
        "market_status",
        "investment_potential_score",
    )


def zone_investment_linear(spark: SparkSession, root: str) -> DataFrame:
    """35 k-means zones, ridge revenue model, market label per zone."""
    return investment_map(spark, root, model="linear")


def zone_investment_boosted(spark: SparkSession, root: str) -> DataFrame:
    """35 k-means zones, boosted-tree revenue model, market label per zone."""
    return investment_map(spark, root, model="boosted")


def zone_fit(spark: SparkSession, root: str) -> DataFrame:
    """Each point with its k-means zone (35 zones) and that zone's centre."""
    points = city_points(spark, root)
    centres = models.zone_centres_of(models.fit_zones(points, k=35))
    zoned = points.withColumn("zone_id", zones.nearest_zone(F.col("latitude"), F.col("longitude"), centres))
    return zoned.join(F.broadcast(zones.centres_frame(spark, centres)), "zone_id", "left")


def _fitted_features(spark: SparkSession, root: str) -> DataFrame:
    points = city_points(spark, root)
    return features_for(spark, root, models.zone_centres_of(models.fit_zones(points, k=35)))


def revenue_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-tree (50 trees) prediction of each k-means zone's revenue."""
    features = _fitted_features(spark, root)
    if features.isEmpty():
        return features.select("zone_id", "avg_actual_revenue", F.lit(None).cast("double").alias("prediction"))
    scored = models.score(models.fit_boosted(features), features)
    return scored.select("zone_id", "avg_actual_revenue", "prediction")


def boosted_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each demand feature in the boosted revenue model."""
    features = _fitted_features(spark, root)
    if features.isEmpty():
        return spark.createDataFrame([], "feature string, importance double")
    return models.feature_importance(spark, models.fit_boosted(features))


def zone_count_elbow(spark: SparkSession, root: str) -> DataFrame:
    """k-means cost for k = 10, 15, ..., 105 over the city's points."""
    return models.elbow_curve(spark, city_points(spark, root))


def zone_review_velocity(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Per fixed-grid zone and month: venue reviews, lodging reviews and lodging reviews per venue review.

    Venue reviews of the city's located businesses count in the month of their
    event time (reviews without one drop out); lodging reviews of located
    listings count in the month of their date, once per reviewed listing.  A
    zone-month with reviews on one side only keeps a row with 0 on the other;
    the ratio is null without venue reviews.
    """
    use_utc(spark)
    places = table(spark, root, "business").where(F.col("city") == city)
    zoned_biz = zones.assign_zones(places, GRID).select("business_id", "zone_id").distinct()
    zoned_lst = zones.assign_zones(table(spark, root, "listings"), GRID).select(
        F.col("id").alias("listing_id"), "zone_id"
    ).distinct()
    venue = table(spark, root, "review").select(
        "business_id", year_month(parse_event_time(F.col("date"))).alias("year_month")
    ).where(F.col("year_month").isNotNull())
    venue = skewed_join(venue, zoned_biz, "business_id").groupBy("zone_id", "year_month").agg(
        F.count("*").alias("venue_reviews")
    )
    stay = table(spark, root, "stay_reviews").select("listing_id", year_month(F.col("date")).alias("year_month"))
    stay = skewed_join(stay.where(F.col("year_month").isNotNull()), zoned_lst, "listing_id").groupBy(
        "zone_id", "year_month"
    ).agg(F.count("*").alias("stay_reviews"))
    joined = venue.join(stay, ["zone_id", "year_month"], "full")
    v = F.coalesce(F.col("venue_reviews"), F.lit(0))
    st = F.coalesce(F.col("stay_reviews"), F.lit(0))
    return joined.select(
        "zone_id", "year_month", v.alias("venue_reviews"), st.alias("stay_reviews"),
        F.when(v > 0, st / v).alias("stay_per_venue_review"),
    )


DAY_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"


def zone_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per fixed-grid zone and month of last review: listings, mean nightly price and mean revenue estimate.

    A listing counts in the month of its last review (``yyyy-MM-dd``, a real
    date); listings never reviewed, or with another date form, drop out.
    Means skip missing prices; repeated listing rows weigh the means again,
    as in the zone supply.
    """
    listings = zones.priced_listings(table(spark, root, "listings"))
    day = F.when(
        F.col("last_review").rlike(DAY_SHAPE), F.try_to_timestamp(F.col("last_review"), F.lit("yyyy-MM-dd"))
    ).cast("date")
    dated = zones.assign_zones(listings, GRID).withColumn("year_month", year_month(day)).where(
        F.col("year_month").isNotNull()
    )
    return dated.groupBy("zone_id", "year_month").agg(
        F.count_distinct("id").alias("listings"),
        F.avg("price_clean").alias("avg_nightly_price"),
        F.avg("est_monthly_revenue").alias("avg_actual_revenue"),
    )


def host_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per fixed-grid zone: listings, hosts, and the share of listings held by the largest host.

    Tells a saturated zone run by a few operators from broad supply.  Listings
    are counted once per id.  Two grouped aggregates (per zone and host, then
    per zone), each partially aggregated, so a host or zone holding a third of
    the listings costs no more than any other.
    """
    located = zones.assign_zones(table(spark, root, "listings"), GRID).select("zone_id", "host_id", "id").distinct()
    per_host = located.groupBy("zone_id", "host_id").agg(F.count("*").alias("n"))
    return per_host.groupBy("zone_id").agg(
        F.sum("n").alias("listings"),
        F.count("*").alias("hosts"),
        (F.max("n") / F.sum("n")).alias("largest_host_share"),
    )


def zone_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per fixed-grid zone: distinct listings, mean nights open per year, mean minimum stay and mean reviews.

    Set beside the market status of the same zone, it shows whether a
    saturated zone is also short of open nights.  Repeated listing rows weigh
    the means again, as in the zone supply.
    """
    located = zones.assign_zones(table(spark, root, "listings"), GRID)
    return located.groupBy("zone_id").agg(
        F.count_distinct("id").alias("listings"),
        F.avg("availability_365").alias("avg_availability_365"),
        F.avg("minimum_nights").alias("avg_minimum_nights"),
        F.avg("number_of_reviews").alias("avg_number_of_reviews"),
    )


def zone_market_availability(spark: SparkSession, root: str) -> DataFrame:
    """The fixed-grid investment report with each zone's availability, one table for the map.

    Both sides hold at most one row per zone, so the join is tiny.
    """
    report = investment_map(spark, root, centres=GRID)
    availability = zone_availability(spark, root).select(
        "zone_id", "avg_availability_365", "avg_minimum_nights", "avg_number_of_reviews"
    )
    return report.join(availability, "zone_id", "left")


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

GRID_CENTRES_SQL = """
SELECT CAST(5 * i + j AS INTEGER) AS zone_id, 36.02::DOUBLE + 0.04::DOUBLE * i AS center_lat,
       -86.98::DOUBLE + 0.08::DOUBLE * j AS center_lon
FROM range(7) t(i), range(5) s(j)
"""
PRICE_CLEAN_SQL = "TRY_CAST(trim(replace(replace(price, '$', ''), ',', '')) AS DOUBLE)"
LISTING_PRICES_SQL = f"SELECT id, price, {PRICE_CLEAN_SQL} AS price_clean FROM listings"
LISTING_REVENUE_SQL = f"""
SELECT id, price_clean, reviews_per_month, price_clean * coalesce(reviews_per_month, 0) AS est_monthly_revenue
FROM (SELECT *, {PRICE_CLEAN_SQL} AS price_clean FROM listings)
"""
LOCATED_LISTINGS_SQL = """
SELECT id, latitude, longitude FROM listings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
"""
CHECKIN_COUNTS_SQL = """
SELECT business_id,
       CAST(CASE WHEN date IS NOT NULL THEN length(date) - length(replace(date, ',', '')) + 1 END AS INTEGER)
           AS checkin_count
FROM checkin
"""
BUSINESS_CHECKINS_SQL = f"""
SELECT b.business_id, b.stars, b.review_count, coalesce(c.checkin_count, 0) AS checkin_count
FROM business b LEFT JOIN ({CHECKIN_COUNTS_SQL}) c USING (business_id)
"""
LISTING_NEARBY_DEMAND_SQL = f"""
WITH lodging AS (
    SELECT DISTINCT id, latitude, longitude, {PRICE_CLEAN_SQL} * coalesce(reviews_per_month, 0) AS est_monthly_revenue FROM listings
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), venue AS (
    SELECT DISTINCT business_id, latitude, longitude, stars, review_count, checkins FROM business
    LEFT JOIN (SELECT business_id, sum(checkin_count) AS checkins FROM ({CHECKIN_COUNTS_SQL}) GROUP BY 1) USING (business_id)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT l.id, l.est_monthly_revenue, count(v.business_id) AS venues, avg(v.stars) AS avg_stars,
       CAST(coalesce(sum(v.review_count), 0) AS BIGINT) AS reviews, CAST(coalesce(sum(v.checkins), 0) AS BIGINT) AS checkins
FROM lodging l LEFT JOIN venue v
  ON 2 * 6371 * asin(sqrt(pow(sin(radians(l.latitude - v.latitude) / 2), 2)
     + cos(radians(l.latitude)) * cos(radians(v.latitude)) * pow(sin(radians(l.longitude - v.longitude) / 2), 2))) <= 1
GROUP BY l.id, l.est_monthly_revenue
"""
CITY_POINTS_SQL = f"""
SELECT 'business' AS source, business_id AS id, latitude, longitude FROM business
WHERE city = '{DEFAULT_CITY}' AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude)
UNION ALL
SELECT 'listing', CAST(id AS VARCHAR), latitude, longitude FROM ({LOCATED_LISTINGS_SQL})
"""


def _nearest_zone_sql(lat: str, lon: str) -> str:
    return f"""(SELECT c.zone_id FROM ({GRID_CENTRES_SQL}) c
                ORDER BY ({lat} - c.center_lat) * ({lat} - c.center_lat)
                       + ({lon} - c.center_lon) * ({lon} - c.center_lon), c.zone_id LIMIT 1)"""


GRID_ZONED_POINTS_SQL = f"""
SELECT p.source, p.id, p.latitude, p.longitude, {_nearest_zone_sql('p.latitude', 'p.longitude')} AS zone_id
FROM ({CITY_POINTS_SQL}) p
"""
GRID_ZONE_DEMAND_SQL = f"""
SELECT zone_id, count(*) AS total_businesses, avg(stars) AS avg_biz_stars,
       CAST(sum(review_count) AS BIGINT) AS total_biz_reviews, CAST(sum(checkin_count) AS BIGINT) AS total_checkins
FROM (
    SELECT b.stars, b.review_count, coalesce(c.checkin_count, 0) AS checkin_count,
           {_nearest_zone_sql('b.latitude', 'b.longitude')} AS zone_id
    FROM business b LEFT JOIN ({CHECKIN_COUNTS_SQL}) c USING (business_id)
    WHERE b.city = '{DEFAULT_CITY}' AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL
          AND NOT isnan(b.latitude) AND NOT isnan(b.longitude)
) GROUP BY zone_id
"""
GRID_ZONE_SUPPLY_SQL = f"""
SELECT zone_id, count(DISTINCT id) AS airbnb_listing_count, avg(price_clean) AS avg_nightly_price,
       avg(price_clean * coalesce(reviews_per_month, 0)) AS avg_actual_revenue
FROM (
    SELECT id, reviews_per_month, {PRICE_CLEAN_SQL} AS price_clean,
           {_nearest_zone_sql('latitude', 'longitude')} AS zone_id
    FROM listings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
) GROUP BY zone_id
"""
GRID_ZONE_FEATURES_SQL = f"""
SELECT d.zone_id, d.total_businesses, coalesce(d.avg_biz_stars, 0) AS avg_biz_stars,
       coalesce(d.total_biz_reviews, 0) AS total_biz_reviews, coalesce(d.total_checkins, 0) AS total_checkins,
       s.airbnb_listing_count, coalesce(s.avg_nightly_price, 0) AS avg_nightly_price,
       coalesce(s.avg_actual_revenue, 0) AS avg_actual_revenue, c.center_lat, c.center_lon
FROM ({GRID_ZONE_DEMAND_SQL}) d JOIN ({GRID_ZONE_SUPPLY_SQL}) s USING (zone_id)
     JOIN ({GRID_CENTRES_SQL}) c USING (zone_id)
"""

_EVENT_MONTH = (
    r"strftime(CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
    r"THEN try_strptime(r.date, '%Y-%m-%d %H:%M:%S') END, '%Y-%m')"
)
ZONE_REVIEW_VELOCITY_SQL = f"""
WITH zb AS (
    SELECT DISTINCT business_id, {_nearest_zone_sql('latitude', 'longitude')} AS zone_id FROM business
    WHERE city = '{DEFAULT_CITY}' AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND NOT isnan(latitude) AND NOT isnan(longitude)
), zl AS (
    SELECT DISTINCT id AS listing_id, {_nearest_zone_sql('latitude', 'longitude')} AS zone_id FROM listings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
), v AS (
    SELECT zb.zone_id, {_EVENT_MONTH} AS year_month, count(*) AS venue_reviews
    FROM review r JOIN zb USING (business_id) WHERE {_EVENT_MONTH} IS NOT NULL GROUP BY 1, 2
), s AS (
    SELECT zl.zone_id, strftime(sr.date, '%Y-%m') AS year_month, count(*) AS stay_reviews
    FROM stay_reviews sr JOIN zl USING (listing_id) WHERE sr.date IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(v.zone_id, s.zone_id) AS zone_id, coalesce(v.year_month, s.year_month) AS year_month,
       coalesce(v.venue_reviews, 0) AS venue_reviews, coalesce(s.stay_reviews, 0) AS stay_reviews,
       CASE WHEN coalesce(v.venue_reviews, 0) > 0 THEN coalesce(s.stay_reviews, 0) / v.venue_reviews END
           AS stay_per_venue_review
FROM v FULL JOIN s ON v.zone_id = s.zone_id AND v.year_month = s.year_month
"""
ZONE_PRICE_TREND_SQL = f"""
SELECT zone_id, year_month, count(DISTINCT id) AS listings, avg(price_clean) AS avg_nightly_price,
       avg(price_clean * coalesce(reviews_per_month, 0)) AS avg_actual_revenue
FROM (
    SELECT id, reviews_per_month, {PRICE_CLEAN_SQL} AS price_clean,
           {_nearest_zone_sql('latitude', 'longitude')} AS zone_id,
           strftime(CASE WHEN regexp_full_match(last_review, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                         THEN try_strptime(last_review, '%Y-%m-%d') END, '%Y-%m') AS year_month
    FROM listings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
) WHERE year_month IS NOT NULL
GROUP BY zone_id, year_month
"""
HOST_CONCENTRATION_SQL = f"""
WITH located AS (
    SELECT DISTINCT {_nearest_zone_sql('latitude', 'longitude')} AS zone_id, host_id, id FROM listings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
), per_host AS (SELECT zone_id, host_id, count(*) AS n FROM located GROUP BY zone_id, host_id)
SELECT zone_id, CAST(sum(n) AS BIGINT) AS listings, count(*) AS hosts, max(n) / sum(n) AS largest_host_share
FROM per_host GROUP BY zone_id
"""
ZONE_AVAILABILITY_SQL = f"""
SELECT zone_id, count(DISTINCT id) AS listings, avg(availability_365) AS avg_availability_365,
       avg(minimum_nights) AS avg_minimum_nights, avg(number_of_reviews) AS avg_number_of_reviews
FROM (
    SELECT id, availability_365, minimum_nights, number_of_reviews,
           {_nearest_zone_sql('latitude', 'longitude')} AS zone_id
    FROM listings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
) GROUP BY zone_id
"""
