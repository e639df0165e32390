"""End-to-end jobs without reference SQL, checked against plain-Python versions over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd
import pytest

from gapmap.functions import labels
from gapmap.plans import pulse, sentiment, zoning
from plain_sentiment import clean, compound
from support import assert_same_rows

SHAPE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def event_time(text):
    if not isinstance(text, str) or not SHAPE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def status(stay, venue):
    if stay is not None and stay >= 0.6 and venue >= 0.6:
        return labels.BOOMING
    if stay is not None and stay < 0.5 and venue >= 0.6:
        return labels.POOR_STAY
    if stay is not None and stay >= 0.6 and venue < 0.5:
        return labels.BAD_FOOD
    return labels.MIXED


def venue_months(root):
    months = {}
    for text, date in pd.read_parquet(f"{root}/review.parquet")[["text", "date"]].itertuples(index=False):
        ts = event_time(date)
        if ts is not None:
            months.setdefault(ts.strftime("%Y-%m"), []).append(compound(clean(text)))
    return months


def stay_months(root):
    listed = pd.read_parquet(f"{root}/listings.parquet")["id"].value_counts().to_dict()
    months = {}
    for lid, date, text in pd.read_parquet(f"{root}/stay_reviews.parquet")[["listing_id", "date", "comments"]].itertuples(index=False):
        for _ in range(listed.get(lid, 0)):
            key = None if date is None or pd.isna(date) else pd.Timestamp(date).strftime("%Y-%m")
            months.setdefault(key, []).append(compound(clean(text)))
    return months


def test_venue_monthly_sentiment(spark, sf001):
    want = [(m, sum(v) / len(v), len(v)) for m, v in venue_months(sf001).items()]
    assert_same_rows(sentiment.venue_monthly_sentiment(spark, sf001), want)


def test_unsampled_baseline_and_month_comparison(spark, sf001):
    stay = stay_months(sf001)
    baseline = {m: (sum(v) / len(v), len(v)) for m, v in stay.items()}
    assert_same_rows(sentiment.stay_monthly_baseline(spark, sf001, fraction=1.0),
                     [(m, a, n) for m, (a, n) in baseline.items()])
    want = []
    for m, v in venue_months(sf001).items():
        venue = sum(v) / len(v)
        a, n = baseline.get(m, (None, None))
        want.append((m, venue, a, len(v), n, None if a is None else a - venue, status(a, venue)))
    assert_same_rows(sentiment.venue_vs_stay_monthly(spark, sf001), want)


def test_sampled_baseline_within_error(spark, sf001):
    full = stay_months(sf001)
    for row in sentiment.stay_monthly_baseline(spark, sf001).collect():
        n = len(full[row.year_month])
        assert abs(row.airbnb_review_count - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
        mean = sum(full[row.year_month]) / n
        assert abs(row.airbnb_avg_sentiment - mean) <= 4 / math.sqrt(row.airbnb_review_count)


def test_pulse_equals_plain_windows_and_views_agree(spark, sf001):
    rows = pulse.sentiment_pulse_stream(spark, sf001).collect()
    baseline = {r.year_month: (r.airbnb_avg_sentiment, r.airbnb_review_count)
                for r in sentiment.stay_monthly_baseline(spark, sf001).collect()}
    windows = {}
    for value in pd.read_parquet(f"{sf001}/review_feed.parquet")["value"]:
        try:
            msg = json.loads(bytes(value).decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if not isinstance(msg, dict):
            continue
        ts = event_time(msg.get("date"))
        if ts is None:
            continue
        text = msg.get("text") if isinstance(msg.get("text"), str) else None
        day = dt.datetime(ts.year, ts.month, ts.day)
        for k in range(30):
            windows.setdefault(day - dt.timedelta(days=k), []).append(compound(clean(text)))
    want = []
    for start, scores in windows.items():
        venue = sum(scores) / len(scores)
        month = start.strftime("%Y-%m")
        a, n = baseline.get(month, (None, None))
        want.append((start, start + dt.timedelta(days=30), month, venue, a, len(scores), n,
                     None if a is None else a - venue, status(a, venue)))
    assert_same_rows(rows, want)

    newest = max(rows, key=lambda r: r.window_start)
    latest = pulse.latest_pulse(spark, sf001).collect()
    assert len(latest) == 1 and latest[0].window_start == newest.window_start
    assert latest[0].yelp_avg_sentiment == pytest.approx(round(newest.yelp_avg_sentiment, 2), abs=0.005)
    history = pulse.pulse_history(spark, sf001).orderBy("position").collect()
    order = sorted(rows, key=lambda r: (r.year_month, r.window_start), reverse=True)
    assert [h.window_start for h in history] == [r.window_start for r in order]
    assert [h.position for h in history] == list(range(1, len(rows) + 1))
    grades = {r.window_start: r.severity for r in pulse.pulse_status_severity(spark, sf001).collect()}
    for r in rows:
        want_grade = "success" if "Booming" in r.tourism_status else "warning" if "Poor" in r.tourism_status else "info"
        assert grades[r.window_start] == want_grade
    assert_same_rows(pulse.pulse_trend(spark, sf001),
                     [(r.year_month, r.window_start, r.yelp_avg_sentiment, r.airbnb_avg_sentiment) for r in rows])


def test_fixed_grid_report_snapshot_and_map_agree(spark, sf001):
    report = zoning.zone_investment_fixed_grid(spark, sf001).collect()
    features = {r.zone_id: r for r in zoning.zone_features_fixed(spark, sf001).collect()}
    preds = {r.zone_id: r.prediction for r in zoning.revenue_ridge(spark, sf001).collect()}

    def half_away(x, d):
        return math.copysign(math.floor(abs(x) * 10 ** d + 0.5) / 10 ** d, x)

    for r in report:
        f, p = features[r.zone_id], preds[r.zone_id]
        score = p - f.avg_actual_revenue
        want = labels.HIDDEN_GEM if score > 100 else labels.SATURATED if score < -100 else labels.BALANCED
        assert r.market_status == want
        assert r.investment_potential_score == pytest.approx(half_away(score, 2))
        assert r.avg_biz_rating == pytest.approx(half_away(f.avg_biz_stars, 1))
    assert_same_rows(zoning.result_csv_snapshot(spark, sf001), [tuple(r) for r in report])
    assert_same_rows(zoning.zone_map_points(spark, sf001),
                     [(r.zone_id, r.center_lat, r.center_lon, r.market_status, r.investment_potential_score)
                      for r in report])


def test_market_availability_is_the_report_with_availability(spark, sf001):
    report = {r.zone_id: tuple(r) for r in zoning.zone_investment_fixed_grid(spark, sf001).collect()}
    avail = {r.zone_id: (r.avg_availability_365, r.avg_minimum_nights, r.avg_number_of_reviews)
             for r in zoning.zone_availability(spark, sf001).collect()}
    want = [report[z] + avail.get(z, (None, None, None)) for z in report]
    assert_same_rows(zoning.zone_market_availability(spark, sf001), want)
