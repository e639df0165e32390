"""Decision labels: market status of a zone, tourism status of a month or window.

The thresholds and label texts are the application's published outputs, kept
verbatim so reports stay comparable across runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market status labels, from most to least attractive for investment.
HIDDEN_GEM = "Hidden Gem (Invest)"
SATURATED = "Saturated (Avoid)"
BALANCED = "Balanced Market"

# Tourism status labels, in the order the rule tests them.
BOOMING = "Tourism Booming (Both High) 🚀"
POOR_STAY = "Great Food, Poor Stay (Yelp > Airbnb) 🍔"
BAD_FOOD = "Great Stay, Bad Food (Airbnb > Yelp) 🛌"
MIXED = "Mixed / Neutral 😐"


def investment_score(predicted: Column, actual: Column) -> Column:
    """Predicted minus actual revenue: positive when a zone earns less than its demand predicts."""
    return predicted - actual


def market_status(score: Column, threshold: float = 100.0) -> Column:
    """Three-way label on the unrounded score; exactly ±threshold and null are balanced."""
    return (
        F.when(score > threshold, F.lit(HIDDEN_GEM))
        .when(score < -threshold, F.lit(SATURATED))
        .otherwise(F.lit(BALANCED))
    )


def sentiment_gap(stay: Column, venue: Column) -> Column:
    """Lodging mean minus venue mean; negative when venues are liked more than stays."""
    return stay - venue


def tourism_status(stay: Column, venue: Column, high: float = 0.6, low: float = 0.5) -> Column:
    """Four-way alignment label; the first matching rule wins and null means mixed."""
    return (
        F.when((stay >= high) & (venue >= high), F.lit(BOOMING))
        .when((stay < low) & (venue >= high), F.lit(POOR_STAY))
        .when((stay >= high) & (venue < low), F.lit(BAD_FOOD))
        .otherwise(F.lit(MIXED))
    )


def status_severity(status: Column) -> Column:
    """Display grade: ``success`` for booming, ``warning`` for a poor stay, else ``info``."""
    return (
        F.when(status.contains("Booming"), F.lit("success"))
        .when(status.contains("Poor"), F.lit("warning"))
        .otherwise(F.lit("info"))
    )
