"""Investment maps beyond one city: every city judged by its own revenue model, and labels checked by models that never saw the zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmap.functions.labels import investment_score, market_status
from gapmap.operators import zones
from gapmap.operators.models import LABEL
from gapmap.operators.ordering import number_rows
from gapmap.operators.ridge import fit_groups, hold_out, predicted
from gapmap.plans.zoning import zone_features_fixed, zone_report
from gapmap.session import broadcast_if_small, shared_dir
from gapmap.sources.readers import read_csv
from gapmap.sources.writers import write_csv_snapshot

#: What makes a city: namesakes in two states are different ones.
CITY = ["city", "state"]

LODGING_SCHEMA = (
    "id bigint, city string, state string, name string, host_id bigint, host_name string, neighbourhood string, latitude double, "
    "longitude double, room_type string, price string, minimum_nights bigint, number_of_reviews bigint, last_review string, "
    "reviews_per_month double, availability_365 bigint"
)


def read_lodging(spark: SparkSession, folder: str) -> DataFrame:
    """The lodging listings of all cities, from one CSV file for each, at any depth under ``folder``."""
    return read_csv(spark, folder, schema=LODGING_SCHEMA, recursive=True)


def city_centres(lodging: DataFrame) -> DataFrame:
    """``(city, state, centres)``: a grid of 35 zones around the median place of each city's located listings."""
    middle = zones.has_coordinates(lodging).groupBy(*CITY).agg(F.median("latitude").alias("lat"), F.median("longitude").alias("lon"))
    grid = [F.struct(F.lit(5 * i + j).alias("zone_id"), (F.col("lat") + 0.04 * (i - 3)).alias("lat"), (F.col("lon") + 0.08 * (j - 2)).alias("lon"))
            for i in range(7) for j in range(5)]
    return middle.select(*CITY, F.array(*grid).alias("centres"))


def cities_report(business: DataFrame, checkin: DataFrame, lodging: DataFrame) -> DataFrame:
    """The zones of all cities by falling investment score, each with its ``rank``.

    A city is a pair of names for city and state; rows without either drop out. All cities are zoned, fitted and labelled together.
    """
    named = lambda df: df.where((F.col("city") != "") & (F.col("state") != ""))
    lodging = named(lodging)
    centres = city_centres(lodging).checkpoint()
    by = [*CITY, "zone_id"]

    def zoned(df: DataFrame) -> DataFrame:
        placed = zones.has_coordinates(df).join(broadcast_if_small(centres), CITY)
        return placed.withColumn("zone_id", zones.nearest_zone(F.col("latitude"), F.col("longitude"), F.col("centres"))).drop("centres")

    venues = named(business).select("business_id", *CITY, "latitude", "longitude", "stars", "review_count")
    demand = zones.zone_demand(zoned(zones.business_checkins(venues, checkin)), by)
    supply = zones.zone_supply(zoned(zones.priced_listings(lodging)), by)
    centre = F.col("centres")[F.col("zone_id")]
    features = zones.fill_zero(demand.join(supply, by)).join(broadcast_if_small(centres), CITY)
    features = features.withColumns({"center_lat": centre["lat"], "center_lon": centre["lon"]}).drop("centres").checkpoint()
    scored = features.join(broadcast_if_small(fit_groups(features, CITY)), CITY).withColumn("prediction", predicted())
    report = zone_report(scored, keep=CITY)
    ranked = number_rows(report, [F.desc("investment_potential_score"), *by], "rank")
    return ranked.select((F.col("rank") + 1).cast("int").alias("rank"), *report.columns)


def write_cities_report(business: DataFrame, checkin: DataFrame, lodging: DataFrame, path: str) -> DataFrame:
    """Make the report on all cities and replace the one at ``path``, a single CSV file."""
    shared_dir(business.sparkSession)
    report = cities_report(business, checkin, lodging)
    write_csv_snapshot(report.orderBy("rank"), path)
    return report


def zone_label_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Each fixed-grid zone's label beside the one that a model fitted to all other zones would give it.

    The map scores the zones that it was fitted to, so a zone can pull the model towards itself. Fewer than two zones give no rows.
    """
    features = zone_features_fixed(spark, root)
    fitted = features.crossJoin(F.broadcast(fit_groups(features, []))).withColumn("fitted_prediction", predicted()).drop("intercept", "weights")
    judged = hold_out(fitted)
    status = lambda prediction: market_status(investment_score(F.col(prediction), F.col(LABEL)))
    return judged.select(
        "zone_id", LABEL, "fitted_prediction", "holdout_prediction", status("fitted_prediction").alias("fitted_status"),
        status("holdout_prediction").alias("holdout_status"),
    ).withColumn("stable", F.col("fitted_status") == F.col("holdout_status"))
