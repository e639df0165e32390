"""Scalar parsing helpers for prices, check-in lists, dates and names.

All casts are ``try_*`` so ANSI mode turns bad input into null instead of a
failed job.  The jobs run with the session time zone set to UTC (see
``gapmap.session.use_utc``), which makes timestamp parsing and month keys UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_price(price: Column) -> Column:
    """``'$1,250.00'`` -> 1250.0: drop every ``$`` and ``,``, trim, read as double.

    Anything that is not a plain decimal number afterwards (``N/A``, empty, ``€120.00``, ``NaN``, ``12d``) is null.
    """
    text = F.trim(F.translate(price, "$,", ""))
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), text.try_cast("double"))


def revenue_proxy(price_clean: Column, reviews_per_month: Column) -> Column:
    """Monthly revenue estimate: nightly price times reviews per month.

    A missing review rate counts as 0; a missing price stays null.
    """
    return price_clean * F.coalesce(reviews_per_month, F.lit(0.0))


def checkin_count(dates: Column) -> Column:
    """Number of items in a comma-separated check-in list (commas + 1).

    The items are not validated: an empty list counts 1 and a trailing comma
    adds 1.  A null list gives null.
    """
    commas = F.length(dates) - F.length(F.replace(dates, F.lit(","), F.lit("")))
    return F.when(dates.isNotNull(), (commas + 1).cast("int"))


def year_prefix(date_text: Column) -> Column:
    """First four characters of a date string, unvalidated (partition key)."""
    return F.substring(date_text, 1, 4)


EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_event_time(date_text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` -> timestamp; null for any other form or an invalid date.

    The text must have exactly that shape (two-digit fields, no surrounding
    space) and be a real calendar date and time.
    """
    return F.when(date_text.rlike(EVENT_TIME_SHAPE), F.try_to_timestamp(date_text, F.lit(EVENT_TIME_FORMAT)))


def year_month(ts: Column) -> Column:
    """Zero-padded ``yyyy-MM`` key of a timestamp or date; null stays null."""
    return F.date_format(ts, "yyyy-MM")


def name_slash(city: Column) -> Column:
    """Folder name with every ``/`` and backslash replaced by ``_``."""
    return F.translate(city, "/\\", "__")


def name_fwd(city: Column) -> Column:
    """Folder name with only ``/`` replaced by ``_``."""
    return F.translate(city, "/", "_")


def name_words(city: Column) -> Column:
    """Folder name with commas removed and each space turned into ``_``."""
    return F.replace(F.replace(city, F.lit(","), F.lit("")), F.lit(" "), F.lit("_"))


def url_basename(url: Column) -> Column:
    """Last ``/``-separated segment of a URL."""
    return F.substring_index(url, "/", -1)
