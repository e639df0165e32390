"""Region and city predicates over business rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 50 US state postal codes (DC is not a state).
US_STATES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
)

# The 13 Canadian province and territory codes.
CANADA_CODES = ("AB", "BC", "MB", "NB", "NL", "NS", "NT", "NU", "ON", "PE", "QC", "SK", "YT")

UNKNOWN_CITY = "Unknown"


def in_region(state: Column, codes: Sequence[str]) -> Column:
    """Exact, case-sensitive membership; a null state is never in a region."""
    return F.coalesce(state.isin(*codes), F.lit(False))


def filter_region(df: DataFrame, codes: Sequence[str] | None = None, state_col: str = "state") -> DataFrame:
    """Keep rows whose state is one of ``codes``; ``None`` keeps everything.

    A plain ``IN`` (a null state is not kept) pushes down into the Parquet scan.
    """
    return df if codes is None else df.where(F.col(state_col).isin(*codes))


def filter_cities(df: DataFrame, cities: Sequence[str] | None = None, city_col: str = "city") -> DataFrame:
    """Exact-match city allow-list; an empty or missing list keeps every row."""
    if not cities:
        return df
    return df.where(F.col(city_col).isin(*cities))


def city_name(city: Column) -> Column:
    """A missing city becomes ``Unknown``; other spellings are kept as they are."""
    return F.coalesce(city, F.lit(UNKNOWN_CITY))


def cities_in_region(business: DataFrame, codes: Sequence[str] = US_STATES) -> DataFrame:
    """Per city, the state of its business with the least id, and whether that state is in ``codes``.

    One grouped pass with ``min_by``: no sort, and the per-city state is a
    partial aggregate, so a city holding a third of all rows costs nothing extra.
    """
    return (
        business.select(city_name(F.col("city")).alias("city"), "business_id", "state")
        .groupBy("city")
        .agg(F.min_by(F.struct("state"), "business_id")["state"].alias("first_state"))
        .withColumn("admitted", in_region(F.col("first_state"), codes))
    )
