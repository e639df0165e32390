"""Ridge models of many groups and with a zone held out, and the report on all cities, against separate fits."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gapmap.operators.ridge import fit_groups, hold_out
from gapmap.plans import markets
from test_models import closed_form_ridge

SCHEMA = ("city string, zone_id int, total_businesses double, avg_biz_stars double, total_biz_reviews double, total_checkins double, "
          "avg_actual_revenue double")


def zones_of(city, n, rng, constant=()):
    """Invented zones; ``constant`` columns hold one value."""
    for zone in range(n):
        values = [rng.uniform(0, 10 ** (i + 1)) for i in range(5)]
        yield (city, zone, *(4.5 if i in constant else v for i, v in enumerate(values)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return [*zones_of("a", 30, rng), *zones_of("b", 5, rng, (1,)), *zones_of("c", 8, rng, (4,)), *zones_of("d", 1, rng), *zones_of("e", 2, rng, (0, 1, 2, 3))]


def test_each_group_has_the_model_of_a_separate_fit(spark, rows):
    found = {r.city: (r.intercept, *r.weights) for r in fit_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), ["city"]).collect()}
    assert set(found) == set("abcde")
    for city, model in found.items():
        data = np.array([r[2:] for r in rows if r[0] == city])
        intercept, weights = closed_form_ridge(data[:, :4], data[:, 4])
        assert model == pytest.approx((intercept, *weights), rel=1e-7, abs=1e-9)


def test_a_held_out_zone_is_scored_by_the_others(spark, rows):
    # Without its last zone, this city has a constant feature.
    city = [(c, z, b, 3.0 if z < 29 else 4.0, *rest) for c, z, b, _, *rest in rows if c == "a"]
    found = {r.zone_id: r.holdout_prediction for r in hold_out(spark.createDataFrame(city, SCHEMA)).collect()}
    data = np.array([r[2:] for r in city])
    for zone in range(30):
        rest = np.delete(data, zone, axis=0)
        intercept, weights = closed_form_ridge(rest[:, :4], rest[:, 4])
        assert found[zone] == pytest.approx(intercept + data[zone, :4] @ weights, rel=1e-7)


def test_one_zone_alone_has_no_holdout(spark, rows):
    assert hold_out(spark.createDataFrame([r for r in rows if r[0] == "d"], SCHEMA)).collect() == []


def test_fitted_predictions_are_those_of_the_map(spark, sf001):
    from gapmap.plans.zoning import revenue_ridge

    ridge = {r.zone_id: r.prediction for r in revenue_ridge(spark, sf001).collect()}
    judged = {r.zone_id: r for r in markets.zone_label_holdout(spark, sf001).collect()}
    assert set(judged) == set(ridge)
    assert all(judged[z].fitted_prediction == pytest.approx(p, rel=1e-7) for z, p in ridge.items())
    assert all(r.stable == (r.fitted_status == r.holdout_status) for r in judged.values())


def test_report_equals_a_separate_look_at_each_city(spark, sf001, tmp_path):
    business, checkin = (spark.read.parquet(f"{sf001}/{x}.parquet") for x in ("business", "checkin"))
    lodging = spark.read.parquet(f"{sf001}/city_listings.parquet")
    report = markets.write_cities_report(business, checkin, lodging, str(tmp_path / "report")).toPandas().sort_values("rank")
    assert list(report["rank"]) == list(range(1, len(report) + 1))
    assert report["investment_potential_score"].is_monotonic_decreasing
    homes, venues = (df.toPandas() for df in (lodging, business.join(
        checkin.selectExpr("business_id", "length(date) - length(replace(date, ',', '')) + 1 as visits"), "business_id", "left").fillna({"visits": 0})))
    assert len(set(zip(report.city, report.state))) > 2
    for (city, state), found in report.groupby(["city", "state"]):
        here = lambda df: df[(df.city == city) & (df.state == state) & df.latitude.notna() & df.longitude.notna()].copy()
        home, venue = here(homes), here(venues)
        centres = [(home.latitude.median() + 0.04 * (i - 3), home.longitude.median() + 0.08 * (j - 2)) for i in range(7) for j in range(5)]
        nearest = lambda r: min(range(35), key=lambda z: ((r.latitude - centres[z][0]) ** 2 + (r.longitude - centres[z][1]) ** 2, z))
        home["zone"], venue["zone"] = home.apply(nearest, axis=1), venue.apply(nearest, axis=1) if len(venue) else []
        price = home.price.str.replace("[$,]", "", regex=True).str.strip().where(lambda x: x.str.fullmatch(r"\d+\.?\d*")).astype(float)
        home["revenue"] = price * home.reviews_per_month.fillna(0)
        both = sorted(set(home.zone) & set(venue.zone))
        assert sorted(found.zone_id) == both
        demand = venue.groupby("zone").agg(n=("stars", "size"), stars=("stars", "mean"), reviews=("review_count", "sum"), visits=("visits", "sum")).loc[both]
        revenue = home.groupby("zone").revenue.mean().loc[both].fillna(0)
        x = demand.fillna(0).to_numpy(float)
        intercept, weights = closed_form_ridge(x, revenue.to_numpy())
        expected = dict(zip(both, intercept + x @ weights - revenue))
        for r in found.itertuples():
            assert r.investment_potential_score == pytest.approx(expected[r.zone_id], abs=0.006)
            assert (r.center_lat, r.center_lon) == pytest.approx(centres[r.zone_id])

