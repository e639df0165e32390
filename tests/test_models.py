"""Ridge against its closed form; k-means and boosted-tree invariants."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapmap.operators import zones
from gapmap.plans import zoning


def closed_form_ridge(x: np.ndarray, y: np.ndarray, lam: float = 0.1):
    """(C + (lam / sd_y) diag(C)) beta = c with population moments; zero-variance features get 0."""
    xm, ym = x.mean(axis=0), y.mean()
    sd_y = y.std()
    if sd_y == 0:
        return ym, np.zeros(x.shape[1])
    xc, yc = x - xm, y - ym
    cov = xc.T @ xc / len(y)
    c = xc.T @ yc / len(y)
    keep = np.diag(cov) > 0
    beta = np.zeros(x.shape[1])
    a = cov[np.ix_(keep, keep)] + (lam / sd_y) * np.diag(np.diag(cov)[keep])
    beta[keep] = np.linalg.solve(a, c[keep])
    return ym - xm @ beta, beta


def test_market_label_sign_follows_prediction_minus_actual(spark):
    df = spark.createDataFrame(
        [(1, 500.0, 300.0), (2, 300.0, 500.0), (3, 400.0, 300.0), (4, 300.0, 400.0001), (5, 300.0, 299.999)],
        "zone_id int, prediction double, avg_actual_revenue double",
    )
    for c in ("center_lat", "center_lon", "avg_nightly_price", "airbnb_listing_count", "total_businesses",
              "total_checkins", "avg_biz_stars"):
        df = df.withColumn(c, F.lit(1.0))
    got = {r.zone_id: (r.market_status, r.investment_potential_score) for r in zoning.zone_report(df).collect()}
    assert got[1] == ("Hidden Gem (Invest)", 200.0)
    assert got[2] == ("Saturated (Avoid)", -200.0)
    assert got[3][0] == "Balanced Market"
    assert got[4][0] == "Saturated (Avoid)"
    assert got[5][0] == "Balanced Market"


def test_elbow_has_twenty_rows_ending_at_105(spark, sf0001):
    curve = zoning.zone_count_elbow(spark, sf0001).collect()
    assert [r.k for r in curve] == list(range(10, 110, 5))
    assert len(curve) == 20 and curve[-1].k == 105


def test_distance_ties_go_to_least_zone(spark):
    centres = [(7, 2.0, 0.0), (3, 0.0, 0.0), (5, 1.0, 1.0)]
    df = spark.createDataFrame([(1.0, 0.0)], "latitude double, longitude double")
    assert df.select(zones.nearest_zone(F.col("latitude"), F.col("longitude"), centres).alias("z")).first().z == 3
